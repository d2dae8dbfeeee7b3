-- Page views whose lower-cased URL contains 'utm_' (the ad-click filter).
SELECT * FROM page_views WHERE contains(lower(page_url), 'utm_')
