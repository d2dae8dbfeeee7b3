-- Segment ids, rule texts and populations of the latest run in the history.
SELECT DISTINCT time, segment_id, segment_query, segment_population
FROM kpi_history
WHERE time = (SELECT max(time) FROM kpi_history)
