-- The history with event_date as a DATE (unreadable text gives null); everything else unchanged.
SELECT * REPLACE (TRY_CAST(TRY_STRPTIME(event_date, '%Y-%m-%d') AS DATE) AS event_date) FROM kpi_history
