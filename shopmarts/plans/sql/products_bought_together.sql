-- products_bought_together: pairs of products in the same orders.
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.product_id
    FROM lnd_order_items i JOIN lnd_orders o ON i.order_id = o.order_id
    WHERE i.product_id IS NOT NULL
),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
together AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT t.*, a.orders AS orders_a, b.orders AS orders_b,
       t.orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM together t JOIN sold a ON t.product_a = a.product_id JOIN sold b ON t.product_b = b.product_id
