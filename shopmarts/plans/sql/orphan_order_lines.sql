-- orphan_order_lines: order lines whose order header is NULL or unknown.
SELECT item_id, order_id, product_id, _loaded_at,
       CASE WHEN order_id IS NULL THEN 'null_order' ELSE 'unknown_order' END AS reason
FROM lnd_order_items i
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM lnd_orders o WHERE o.order_id = i.order_id)
