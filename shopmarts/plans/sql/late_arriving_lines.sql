-- late_arriving_lines: lines that landed before the first landing of their order header.
WITH h AS (SELECT order_id, min(_loaded_at) AS header_loaded_at FROM lnd_orders GROUP BY order_id)
SELECT i.item_id, i.order_id, i._loaded_at AS line_loaded_at, h.header_loaded_at,
       CAST(floor(epoch_us(h.header_loaded_at - i._loaded_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM lnd_order_items i JOIN h ON i.order_id = h.order_id
WHERE i._loaded_at IS NOT NULL AND i._loaded_at < h.header_loaded_at
