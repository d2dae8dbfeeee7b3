-- Email events in [2026-01-01, 2026-07-01) UTC.
SELECT * FROM email_activity WHERE time >= 1767225600 AND time < 1782864000
