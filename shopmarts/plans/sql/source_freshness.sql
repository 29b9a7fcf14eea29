-- source_freshness: age of the newest load of orders and order lines at 2026-07-01 12:00.
WITH m AS (
    SELECT 'lnd_orders' AS table_name, max(_loaded_at) AS max_loaded_at FROM lnd_orders
    UNION ALL
    SELECT 'lnd_order_items', max(_loaded_at) FROM lnd_order_items
), a AS (
    SELECT table_name, max_loaded_at,
           CAST(floor(epoch_us(TIMESTAMP '2026-07-01 12:00:00' - max_loaded_at) / 1000000.0) AS BIGINT) AS age_seconds
    FROM m
)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 86400 THEN 'pass'
            WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM a
