-- Daily spend KPIs of the V4 segments 'NBA - Offer A' and 'NBA - Offer B', on days both have rows.
WITH daily AS (
  SELECT DISTINCT h.* FROM kpi_history h
  JOIN (SELECT ps_name, segment_id, event_date, max(time) AS t FROM kpi_history GROUP BY ALL) m
    ON h.ps_name = m.ps_name AND h.segment_id = m.segment_id AND h.event_date = m.event_date AND h.time = m.t
  WHERE h.v5_flag = 0 AND h.segment_name IN ('NBA - Offer A', 'NBA - Offer B')
)
SELECT event_date,
       CAST(sum(spend_uniques) FILTER (WHERE segment_name = 'NBA - Offer A') AS BIGINT) AS a_uniques,
       CAST(sum(spend_uniques) FILTER (WHERE segment_name = 'NBA - Offer B') AS BIGINT) AS b_uniques,
       sum(spend_total) FILTER (WHERE segment_name = 'NBA - Offer A') AS a_total,
       sum(spend_total) FILTER (WHERE segment_name = 'NBA - Offer B') AS b_total,
       sum(spend_total) FILTER (WHERE segment_name = 'NBA - Offer A') - sum(spend_total) FILTER (WHERE segment_name = 'NBA - Offer B') AS total_diff
FROM daily
GROUP BY event_date
HAVING count(*) FILTER (WHERE segment_name = 'NBA - Offer A') > 0 AND count(*) FILTER (WHERE segment_name = 'NBA - Offer B') > 0
