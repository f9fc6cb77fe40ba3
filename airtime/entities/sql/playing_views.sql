-- The views with a time and a valid duration, and when they end.
SELECT *, timestamp + to_minutes(duration_minutes) AS ends
FROM viewership_logs
WHERE timestamp IS NOT NULL AND duration_minutes BETWEEN 1 AND 180
