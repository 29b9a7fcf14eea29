-- landing_contract_check: missing keys and texts longer than their declared length.
SELECT 'lnd_orders' AS table_name, order_id AS row_key, 'order_id' AS column_name, 'null_key' AS problem, CAST(NULL AS INTEGER) AS length FROM lnd_orders WHERE order_id IS NULL
UNION ALL
SELECT 'lnd_orders', order_id, 'order_id', 'too_long', CAST(length(order_id) AS INTEGER) FROM lnd_orders WHERE length(order_id) > 36
UNION ALL
SELECT 'lnd_orders', order_id, 'customer_id', 'too_long', CAST(length(customer_id) AS INTEGER) FROM lnd_orders WHERE length(customer_id) > 36
UNION ALL
SELECT 'lnd_orders', order_id, 'status', 'too_long', CAST(length(status) AS INTEGER) FROM lnd_orders WHERE length(status) > 50
UNION ALL
SELECT 'lnd_orders', order_id, 'total_amount', 'too_long', CAST(length(total_amount) AS INTEGER) FROM lnd_orders WHERE length(total_amount) > 50
UNION ALL
SELECT 'lnd_orders', order_id, 'channel', 'too_long', CAST(length(channel) AS INTEGER) FROM lnd_orders WHERE length(channel) > 50
UNION ALL
SELECT 'lnd_orders', order_id, '_source', 'too_long', CAST(length(_source) AS INTEGER) FROM lnd_orders WHERE length(_source) > 100
UNION ALL
SELECT 'lnd_order_items' AS table_name, item_id AS row_key, 'item_id' AS column_name, 'null_key' AS problem, CAST(NULL AS INTEGER) AS length FROM lnd_order_items WHERE item_id IS NULL
UNION ALL
SELECT 'lnd_order_items', item_id, 'item_id', 'too_long', CAST(length(item_id) AS INTEGER) FROM lnd_order_items WHERE length(item_id) > 36
UNION ALL
SELECT 'lnd_order_items', item_id, 'order_id', 'too_long', CAST(length(order_id) AS INTEGER) FROM lnd_order_items WHERE length(order_id) > 36
UNION ALL
SELECT 'lnd_order_items', item_id, 'product_id', 'too_long', CAST(length(product_id) AS INTEGER) FROM lnd_order_items WHERE length(product_id) > 36
UNION ALL
SELECT 'lnd_order_items', item_id, 'quantity', 'too_long', CAST(length(quantity) AS INTEGER) FROM lnd_order_items WHERE length(quantity) > 20
UNION ALL
SELECT 'lnd_order_items', item_id, 'unit_price', 'too_long', CAST(length(unit_price) AS INTEGER) FROM lnd_order_items WHERE length(unit_price) > 50
UNION ALL
SELECT 'lnd_order_items', item_id, 'discount', 'too_long', CAST(length(discount) AS INTEGER) FROM lnd_order_items WHERE length(discount) > 50
UNION ALL
SELECT 'lnd_order_items', item_id, '_source', 'too_long', CAST(length(_source) AS INTEGER) FROM lnd_order_items WHERE length(_source) > 100
UNION ALL
SELECT 'lnd_customers' AS table_name, customer_id AS row_key, 'customer_id' AS column_name, 'null_key' AS problem, CAST(NULL AS INTEGER) AS length FROM lnd_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'lnd_customers', customer_id, 'customer_id', 'too_long', CAST(length(customer_id) AS INTEGER) FROM lnd_customers WHERE length(customer_id) > 36
UNION ALL
SELECT 'lnd_customers', customer_id, 'first_name', 'too_long', CAST(length(first_name) AS INTEGER) FROM lnd_customers WHERE length(first_name) > 100
UNION ALL
SELECT 'lnd_customers', customer_id, 'last_name', 'too_long', CAST(length(last_name) AS INTEGER) FROM lnd_customers WHERE length(last_name) > 100
UNION ALL
SELECT 'lnd_customers', customer_id, 'email', 'too_long', CAST(length(email) AS INTEGER) FROM lnd_customers WHERE length(email) > 255
UNION ALL
SELECT 'lnd_customers', customer_id, 'segment', 'too_long', CAST(length(segment) AS INTEGER) FROM lnd_customers WHERE length(segment) > 50
UNION ALL
SELECT 'lnd_customers', customer_id, 'country', 'too_long', CAST(length(country) AS INTEGER) FROM lnd_customers WHERE length(country) > 100
UNION ALL
SELECT 'lnd_customers', customer_id, 'city', 'too_long', CAST(length(city) AS INTEGER) FROM lnd_customers WHERE length(city) > 100
UNION ALL
SELECT 'lnd_customers', customer_id, '_source', 'too_long', CAST(length(_source) AS INTEGER) FROM lnd_customers WHERE length(_source) > 100
UNION ALL
SELECT 'lnd_products' AS table_name, product_id AS row_key, 'product_id' AS column_name, 'null_key' AS problem, CAST(NULL AS INTEGER) AS length FROM lnd_products WHERE product_id IS NULL
UNION ALL
SELECT 'lnd_products', product_id, 'product_id', 'too_long', CAST(length(product_id) AS INTEGER) FROM lnd_products WHERE length(product_id) > 36
UNION ALL
SELECT 'lnd_products', product_id, 'sku', 'too_long', CAST(length(sku) AS INTEGER) FROM lnd_products WHERE length(sku) > 100
UNION ALL
SELECT 'lnd_products', product_id, 'name', 'too_long', CAST(length(name) AS INTEGER) FROM lnd_products WHERE length(name) > 255
UNION ALL
SELECT 'lnd_products', product_id, 'category', 'too_long', CAST(length(category) AS INTEGER) FROM lnd_products WHERE length(category) > 100
UNION ALL
SELECT 'lnd_products', product_id, 'sub_category', 'too_long', CAST(length(sub_category) AS INTEGER) FROM lnd_products WHERE length(sub_category) > 100
UNION ALL
SELECT 'lnd_products', product_id, 'cost_price', 'too_long', CAST(length(cost_price) AS INTEGER) FROM lnd_products WHERE length(cost_price) > 50
UNION ALL
SELECT 'lnd_products', product_id, 'list_price', 'too_long', CAST(length(list_price) AS INTEGER) FROM lnd_products WHERE length(list_price) > 50
UNION ALL
SELECT 'lnd_products', product_id, 'supplier_id', 'too_long', CAST(length(supplier_id) AS INTEGER) FROM lnd_products WHERE length(supplier_id) > 36
UNION ALL
SELECT 'lnd_products', product_id, '_source', 'too_long', CAST(length(_source) AS INTEGER) FROM lnd_products WHERE length(_source) > 100
UNION ALL
SELECT 'lnd_suppliers' AS table_name, supplier_id AS row_key, 'supplier_id' AS column_name, 'null_key' AS problem, CAST(NULL AS INTEGER) AS length FROM lnd_suppliers WHERE supplier_id IS NULL
UNION ALL
SELECT 'lnd_suppliers', supplier_id, 'supplier_id', 'too_long', CAST(length(supplier_id) AS INTEGER) FROM lnd_suppliers WHERE length(supplier_id) > 36
UNION ALL
SELECT 'lnd_suppliers', supplier_id, 'name', 'too_long', CAST(length(name) AS INTEGER) FROM lnd_suppliers WHERE length(name) > 255
UNION ALL
SELECT 'lnd_suppliers', supplier_id, 'country', 'too_long', CAST(length(country) AS INTEGER) FROM lnd_suppliers WHERE length(country) > 100
UNION ALL
SELECT 'lnd_suppliers', supplier_id, 'contact_email', 'too_long', CAST(length(contact_email) AS INTEGER) FROM lnd_suppliers WHERE length(contact_email) > 255
UNION ALL
SELECT 'lnd_suppliers', supplier_id, '_source', 'too_long', CAST(length(_source) AS INTEGER) FROM lnd_suppliers WHERE length(_source) > 100
