-- Rule edits with the old and new text and the largest population before and after.
WITH runs AS (
  SELECT ps_name, segment_id, time, max(segment_query) AS q, max(segment_population) AS pop FROM kpi_history GROUP BY ps_name, segment_id, time
), prev AS (
  SELECT ps_name, segment_id, time,
         lag(q) OVER (PARTITION BY ps_name, segment_id ORDER BY time) AS last_query,
         lag(pop) OVER (PARTITION BY ps_name, segment_id ORDER BY time) AS population_before
  FROM runs
), keyed AS (
  SELECT ps_name, segment_id, time, segment_query, max(event_date) AS event_date, max(segment_name) AS segment_name,
         max(segment_population) AS population_after
  FROM kpi_history GROUP BY ps_name, segment_id, time, segment_query
)
SELECT k.event_date, k.time, k.ps_name, k.segment_id, k.segment_name, p.last_query AS old_query, k.segment_query AS new_query,
       p.population_before, k.population_after
FROM keyed k JOIN prev p USING (ps_name, segment_id, time)
WHERE p.last_query IS NOT NULL AND (k.segment_query IS NULL OR k.segment_query <> p.last_query)
