-- Day-to-day segment population with the previous day, absolute and percent change.
WITH daily AS (
  SELECT ps_name, segment_id, event_date, arg_max(segment_population, time) AS population
  FROM kpi_history GROUP BY ps_name, segment_id, event_date
)
SELECT ps_name, segment_id, event_date, population,
       lag(event_date) OVER w AS prev_event_date,
       population - lag(population) OVER w AS change,
       CASE WHEN lag(population) OVER w <> 0 THEN CAST(round(CAST((population - lag(population) OVER w) * 100 AS DECIMAL(38, 10)) / lag(population) OVER w, 2) AS DOUBLE) END AS pct_change
FROM daily
WINDOW w AS (PARTITION BY ps_name, segment_id ORDER BY event_date)
