-- Transactions inside the 20-month look-back ending 2027-01-01 07:00 UTC, half-open.
SELECT * FROM transactions WHERE time >= 1746082800 AND time < 1798786800
