-- Page-view, spend and email-open KPIs per segment and week from the week's last daily snapshot.
WITH daily AS (
  SELECT DISTINCT h.* FROM kpi_history h
  JOIN (SELECT ps_name, segment_id, event_date, max(time) AS t FROM kpi_history GROUP BY ALL) m
    ON h.ps_name = m.ps_name AND h.segment_id = m.segment_id AND h.event_date = m.event_date AND h.time = m.t
)
SELECT ps_name, segment_id, week_start, segment_name,
       pageviews_uniques, pageviews_total, pageviews_average,
       spend_uniques, spend_total, spend_average,
       email_opens_uniques, email_opens_total, email_opens_average
FROM (
  SELECT *, strftime(CAST(event_date AS DATE) - CAST((isodow(CAST(event_date AS DATE)) - 1) AS INTEGER), '%Y-%m-%d') AS week_start,
         row_number() OVER (PARTITION BY ps_name, segment_id, strftime(CAST(event_date AS DATE) - CAST((isodow(CAST(event_date AS DATE)) - 1) AS INTEGER), '%Y-%m-%d') ORDER BY time DESC, event_date ASC NULLS LAST, ps_population ASC NULLS LAST, v5_flag ASC NULLS LAST, folder_name ASC NULLS LAST, segment_name ASC NULLS LAST, segment_population ASC NULLS LAST, segment_query ASC NULLS LAST, pageviews_uniques ASC NULLS LAST, pageviews_total ASC NULLS LAST, pageviews_average ASC NULLS LAST, ad_clicks_uniques ASC NULLS LAST, ad_clicks_total ASC NULLS LAST, ad_clicks_average ASC NULLS LAST, social_clicks_uniques ASC NULLS LAST, social_clicks_total ASC NULLS LAST, social_clicks_average ASC NULLS LAST, search_clicks_uniques ASC NULLS LAST, search_clicks_total ASC NULLS LAST, search_clicks_average ASC NULLS LAST, cpc_clicks_uniques ASC NULLS LAST, cpc_clicks_total ASC NULLS LAST, cpc_clicks_average ASC NULLS LAST, spend_uniques ASC NULLS LAST, spend_total ASC NULLS LAST, spend_average ASC NULLS LAST, orders_count_uniques ASC NULLS LAST, orders_count_total ASC NULLS LAST, orders_count_average ASC NULLS LAST, email_sends_uniques ASC NULLS LAST, email_sends_total ASC NULLS LAST, email_sends_average ASC NULLS LAST, email_opens_uniques ASC NULLS LAST, email_opens_total ASC NULLS LAST, email_opens_average ASC NULLS LAST, date_unixtime ASC NULLS LAST) AS rn
  FROM daily
) WHERE rn = 1
