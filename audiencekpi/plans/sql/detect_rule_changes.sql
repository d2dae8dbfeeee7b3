-- Each segment's rule text at each run next to the (greatest) text of its previous run.
WITH keyed AS (
  SELECT ps_name, segment_id, time, segment_query, max(event_date) AS event_date, max(segment_name) AS segment_name
  FROM kpi_history GROUP BY ps_name, segment_id, time, segment_query
), runs AS (
  SELECT ps_name, segment_id, time, max(segment_query) AS q FROM kpi_history GROUP BY ps_name, segment_id, time
), prev AS (
  SELECT ps_name, segment_id, time, lag(q) OVER (PARTITION BY ps_name, segment_id ORDER BY time) AS last_query FROM runs
)
SELECT k.event_date, k.time, k.ps_name, k.segment_id, k.segment_name, k.segment_query, p.last_query,
       CASE WHEN p.last_query IS NULL OR k.segment_query = p.last_query THEN 0 ELSE 1 END AS query_change
FROM keyed k JOIN prev p USING (ps_name, segment_id, time)
