-- landing_profile: rows, NULLs, distinct values and blank texts per landing column.
SELECT 'lnd_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(order_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(customer_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT status) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(status, '\s*')) AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'total_amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT total_amount) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(total_amount, '\s*')) AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'order_ts' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_ts IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT order_ts) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT order_date) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT channel) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(channel, '\s*')) AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, '_loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _loaded_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _loaded_at) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, '_source' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _source IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _source) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(_source, '\s*')) AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_orders' AS table_name, 'order_discount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_discount IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT order_discount) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_orders
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(item_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(order_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(product_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT quantity) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(quantity, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'unit_price' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT unit_price) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(unit_price, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, 'discount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT discount) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(discount, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, '_loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _loaded_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _loaded_at) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_order_items' AS table_name, '_source' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _source IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _source) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(_source, '\s*')) AS BIGINT) AS blank_count FROM lnd_order_items
UNION ALL
SELECT 'lnd_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(customer_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(first_name, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(last_name, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT email) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(email, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'segment' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE segment IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT segment) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(segment, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT country) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(country, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT city) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(city, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, 'signup_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT signup_date) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, '_loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _loaded_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _loaded_at) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_customers' AS table_name, '_source' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _source IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _source) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(_source, '\s*')) AS BIGINT) AS blank_count FROM lnd_customers
UNION ALL
SELECT 'lnd_products' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(product_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'sku' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE sku IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT sku) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(sku, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(name, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT category) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(category, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'sub_category' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE sub_category IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT sub_category) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(sub_category, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'cost_price' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cost_price IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT cost_price) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(cost_price, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'list_price' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE list_price IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT list_price) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(list_price, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, 'supplier_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT supplier_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(supplier_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, '_loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _loaded_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _loaded_at) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_products' AS table_name, '_source' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _source IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _source) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(_source, '\s*')) AS BIGINT) AS blank_count FROM lnd_products
UNION ALL
SELECT 'lnd_suppliers' AS table_name, 'supplier_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT supplier_id) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(supplier_id, '\s*')) AS BIGINT) AS blank_count FROM lnd_suppliers
UNION ALL
SELECT 'lnd_suppliers' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(name, '\s*')) AS BIGINT) AS blank_count FROM lnd_suppliers
UNION ALL
SELECT 'lnd_suppliers' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT country) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(country, '\s*')) AS BIGINT) AS blank_count FROM lnd_suppliers
UNION ALL
SELECT 'lnd_suppliers' AS table_name, 'contact_email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE contact_email IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT contact_email) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(contact_email, '\s*')) AS BIGINT) AS blank_count FROM lnd_suppliers
UNION ALL
SELECT 'lnd_suppliers' AS table_name, '_loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _loaded_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _loaded_at) AS BIGINT) AS distinct_count, CAST(0 AS BIGINT) AS blank_count FROM lnd_suppliers
UNION ALL
SELECT 'lnd_suppliers' AS table_name, '_source' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE _source IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT _source) AS BIGINT) AS distinct_count, CAST(count(*) FILTER (WHERE regexp_full_match(_source, '\s*')) AS BIGINT) AS blank_count FROM lnd_suppliers
