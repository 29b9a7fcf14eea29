-- current_order_status: latest landed status per order, with its number of landed versions.
SELECT order_id, status, _loaded_at, versions
FROM (
    SELECT order_id, status, _loaded_at,
           CAST(count(*) OVER (PARTITION BY order_id) AS BIGINT) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM lnd_orders
)
WHERE rn = 1
