-- Spend per buyer over all transactions; text that is not a plain decimal counts as null.
SELECT canonical_id,
       CAST(sum(CASE WHEN regexp_full_match(order_value, '\s*-?[0-9]+(\.[0-9]+)?\s*')
                     THEN CAST(regexp_replace(order_value, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 10)) END) AS DOUBLE) AS spend
FROM transactions
WHERE canonical_id IS NOT NULL
GROUP BY canonical_id
