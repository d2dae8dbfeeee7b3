-- Transactions whose order value is null or not a plain decimal, with the reason.
SELECT *, CASE WHEN order_value IS NULL THEN 'null' ELSE 'not_numeric' END AS reason
FROM transactions
WHERE order_value IS NULL OR NOT regexp_full_match(order_value, '\s*-?[0-9]+(\.[0-9]+)?\s*')
