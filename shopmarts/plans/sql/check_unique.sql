-- check_unique: key values of landing and staging tables that occur more than once.
SELECT 'lnd_orders' AS table_name, 'order_id' AS column_name, order_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'item_id' AS column_name, item_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'lnd_customers' AS table_name, 'customer_id' AS column_name, customer_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'lnd_products' AS table_name, 'product_id' AS column_name, product_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'lnd_suppliers' AS table_name, 'supplier_id' AS column_name, supplier_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, order_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items' AS table_name, 'item_id' AS column_name, item_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, customer_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS table_name, 'product_id' AS column_name, product_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_suppliers' AS table_name, 'supplier_id' AS column_name, supplier_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM lnd_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
