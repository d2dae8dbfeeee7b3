-- Each segment's last run of each day (rows tying on time ordered by their other columns, nulls last).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ps_name, segment_id, event_date ORDER BY time DESC, ps_population ASC NULLS LAST, v5_flag ASC NULLS LAST, folder_name ASC NULLS LAST, segment_name ASC NULLS LAST, segment_population ASC NULLS LAST, segment_query ASC NULLS LAST, pageviews_uniques ASC NULLS LAST, pageviews_total ASC NULLS LAST, pageviews_average ASC NULLS LAST, ad_clicks_uniques ASC NULLS LAST, ad_clicks_total ASC NULLS LAST, ad_clicks_average ASC NULLS LAST, social_clicks_uniques ASC NULLS LAST, social_clicks_total ASC NULLS LAST, social_clicks_average ASC NULLS LAST, search_clicks_uniques ASC NULLS LAST, search_clicks_total ASC NULLS LAST, search_clicks_average ASC NULLS LAST, cpc_clicks_uniques ASC NULLS LAST, cpc_clicks_total ASC NULLS LAST, cpc_clicks_average ASC NULLS LAST, spend_uniques ASC NULLS LAST, spend_total ASC NULLS LAST, spend_average ASC NULLS LAST, orders_count_uniques ASC NULLS LAST, orders_count_total ASC NULLS LAST, orders_count_average ASC NULLS LAST, email_sends_uniques ASC NULLS LAST, email_sends_total ASC NULLS LAST, email_sends_average ASC NULLS LAST, email_opens_uniques ASC NULLS LAST, email_opens_total ASC NULLS LAST, email_opens_average ASC NULLS LAST, date_unixtime ASC NULLS LAST) AS rn
  FROM kpi_history
) WHERE rn = 1
