-- Extract rows whose update time falls before their run's one-day window.
SELECT order_id, dt, updated_at_timestamp, order_status,
       CAST(date_diff('day', CAST(updated_at_timestamp AS DATE), dt) - 1 AS BIGINT) AS days_late
FROM order_updates
WHERE updated_at_timestamp < CAST(dt - INTERVAL 1 DAY AS TIMESTAMP)
