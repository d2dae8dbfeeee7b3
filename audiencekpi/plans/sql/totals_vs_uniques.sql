-- For each segment's latest daily snapshot, total and uniques of each of the nine metrics.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ps_name, segment_id ORDER BY time DESC, event_date ASC NULLS LAST, ps_population ASC NULLS LAST, v5_flag ASC NULLS LAST, folder_name ASC NULLS LAST, segment_name ASC NULLS LAST, segment_population ASC NULLS LAST, segment_query ASC NULLS LAST, pageviews_uniques ASC NULLS LAST, pageviews_total ASC NULLS LAST, pageviews_average ASC NULLS LAST, ad_clicks_uniques ASC NULLS LAST, ad_clicks_total ASC NULLS LAST, ad_clicks_average ASC NULLS LAST, social_clicks_uniques ASC NULLS LAST, social_clicks_total ASC NULLS LAST, social_clicks_average ASC NULLS LAST, search_clicks_uniques ASC NULLS LAST, search_clicks_total ASC NULLS LAST, search_clicks_average ASC NULLS LAST, cpc_clicks_uniques ASC NULLS LAST, cpc_clicks_total ASC NULLS LAST, cpc_clicks_average ASC NULLS LAST, spend_uniques ASC NULLS LAST, spend_total ASC NULLS LAST, spend_average ASC NULLS LAST, orders_count_uniques ASC NULLS LAST, orders_count_total ASC NULLS LAST, orders_count_average ASC NULLS LAST, email_sends_uniques ASC NULLS LAST, email_sends_total ASC NULLS LAST, email_sends_average ASC NULLS LAST, email_opens_uniques ASC NULLS LAST, email_opens_total ASC NULLS LAST, email_opens_average ASC NULLS LAST, date_unixtime ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM kpi_history)
  ) WHERE rn = 1
)
SELECT ps_name, segment_id, metric, event_date, total, uniques FROM (
  SELECT ps_name, segment_id, 'pageviews' AS metric, event_date, pageviews_total AS total, pageviews_uniques AS uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'ad_clicks', event_date, ad_clicks_total, ad_clicks_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'social_clicks', event_date, social_clicks_total, social_clicks_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'search_clicks', event_date, search_clicks_total, search_clicks_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'cpc_clicks', event_date, cpc_clicks_total, cpc_clicks_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'spend', event_date, spend_total, spend_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'orders_count', event_date, orders_count_total, orders_count_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'email_sends', event_date, email_sends_total, email_sends_uniques FROM latest
  UNION ALL SELECT ps_name, segment_id, 'email_opens', event_date, email_opens_total, email_opens_uniques FROM latest
)
