-- Rows read, keyed, in the 20-month window, qualifying and with a non-numeric value, per shipped metric.
WITH w AS (SELECT 1746082800 AS lo, 1798786800 AS hi),
pv AS (
  SELECT count(*) AS n, count(canonical_id) AS k,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w)) AS win,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w) AND contains(lower(page_url), 'utm_')) AS ad,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w) AND contains(lower(page_url), '=social')) AS social,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w) AND contains(lower(page_url), '=search')) AS search,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w) AND contains(lower(page_url), '=cpc')) AS cpc
  FROM page_views
), tx AS (
  SELECT count(*) AS n, count(canonical_id) AS k,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w)) AS win,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w)
                          AND (order_value IS NULL OR NOT regexp_full_match(order_value, '\s*-?[0-9]+(\.[0-9]+)?\s*'))) AS bad
  FROM transactions
), em AS (
  SELECT count(*) AS n, count(canonical_id) AS k,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w)) AS win,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w) AND event_type = 'send') AS sends,
         count(*) FILTER (WHERE canonical_id IS NOT NULL AND time >= (SELECT lo FROM w) AND time < (SELECT hi FROM w) AND event_type = 'open') AS opens
  FROM email_activity
)
SELECT 'pageviews' AS metric, 'page_views' AS source, n AS rows_read, k AS rows_keyed, win AS rows_in_window, win AS rows_qualifying, 0 AS bad_values FROM pv
UNION ALL SELECT 'ad_clicks', 'page_views', n, k, win, ad, 0 FROM pv
UNION ALL SELECT 'social_clicks', 'page_views', n, k, win, social, 0 FROM pv
UNION ALL SELECT 'search_clicks', 'page_views', n, k, win, search, 0 FROM pv
UNION ALL SELECT 'cpc_clicks', 'page_views', n, k, win, cpc, 0 FROM pv
UNION ALL SELECT 'spend', 'transactions', n, k, win, win, bad FROM tx
UNION ALL SELECT 'orders_count', 'transactions', n, k, win, win, 0 FROM tx
UNION ALL SELECT 'email_sends', 'email_activity', n, k, win, sends, 0 FROM em
UNION ALL SELECT 'email_opens', 'email_activity', n, k, win, opens, 0 FROM em
