-- check_not_null: landing rows breaking a declared not-null check.
SELECT 'lnd_orders' AS table_name, 'order_id' AS column_name, order_id AS row_key FROM lnd_orders WHERE order_id IS NULL
UNION ALL
SELECT 'lnd_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_key FROM lnd_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'lnd_orders' AS table_name, 'status' AS column_name, order_id AS row_key FROM lnd_orders WHERE status IS NULL
UNION ALL
SELECT 'lnd_orders' AS table_name, 'order_date' AS column_name, order_id AS row_key FROM lnd_orders WHERE order_date IS NULL
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'item_id' AS column_name, item_id AS row_key FROM lnd_order_items WHERE item_id IS NULL
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'order_id' AS column_name, item_id AS row_key FROM lnd_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'product_id' AS column_name, item_id AS row_key FROM lnd_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'lnd_customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_key FROM lnd_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'lnd_customers' AS table_name, 'email' AS column_name, customer_id AS row_key FROM lnd_customers WHERE email IS NULL
UNION ALL
SELECT 'lnd_products' AS table_name, 'product_id' AS column_name, product_id AS row_key FROM lnd_products WHERE product_id IS NULL
UNION ALL
SELECT 'lnd_products' AS table_name, 'sku' AS column_name, product_id AS row_key FROM lnd_products WHERE sku IS NULL
UNION ALL
SELECT 'lnd_suppliers' AS table_name, 'supplier_id' AS column_name, supplier_id AS row_key FROM lnd_suppliers WHERE supplier_id IS NULL
