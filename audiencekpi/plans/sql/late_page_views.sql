-- Per UTC event day: all page views, those stored after 07:00 UTC of the next day, and their share.
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS VARCHAR) AS event_date,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received) > ((day + 1) * 86400 + 25200) * 1000000) AS late_rows,
       CAST(count(*) FILTER (WHERE epoch_us(received) > ((day + 1) * 86400 + 25200) * 1000000) AS DOUBLE) / count(*) AS late_share
FROM (SELECT floor(time / 86400) AS day, received FROM page_views WHERE time IS NOT NULL)
GROUP BY day
