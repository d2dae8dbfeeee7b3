-- History rows of parents matching 'ml_', folders matching 'rfm|nba', any named segment, October 2026.
SELECT * FROM kpi_history
WHERE regexp_matches(lower(ps_name), 'ml_') AND regexp_matches(lower(folder_name), 'rfm|nba') AND segment_name IS NOT NULL
  AND event_date >= '2026-10-01' AND event_date < '2026-11-01'
