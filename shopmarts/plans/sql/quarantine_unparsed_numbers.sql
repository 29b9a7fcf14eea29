-- quarantine_unparsed_numbers: numeric texts that do not parse, as landed.
SELECT 'lnd_orders' AS table_name, order_id AS row_key, 'total_amount' AS column_name, total_amount AS raw_value FROM lnd_orders WHERE total_amount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(18,4)) END) IS NULL
UNION ALL
SELECT 'lnd_order_items' AS table_name, item_id AS row_key, 'quantity' AS column_name, quantity AS raw_value FROM lnd_order_items WHERE quantity IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END) IS NULL
UNION ALL
SELECT 'lnd_order_items' AS table_name, item_id AS row_key, 'unit_price' AS column_name, unit_price AS raw_value FROM lnd_order_items WHERE unit_price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ') AS DECIMAL(18,4)) END) IS NULL
UNION ALL
SELECT 'lnd_order_items' AS table_name, item_id AS row_key, 'discount' AS column_name, discount AS raw_value FROM lnd_order_items WHERE discount IS NOT NULL AND (CASE WHEN regexp_full_match(trim(discount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(discount, ' ') AS DECIMAL(18,4)) END) IS NULL
UNION ALL
SELECT 'lnd_products' AS table_name, product_id AS row_key, 'cost_price' AS column_name, cost_price AS raw_value FROM lnd_products WHERE cost_price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(cost_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost_price, ' ') AS DECIMAL(18,4)) END) IS NULL
UNION ALL
SELECT 'lnd_products' AS table_name, product_id AS row_key, 'list_price' AS column_name, list_price AS raw_value FROM lnd_products WHERE list_price IS NOT NULL AND (CASE WHEN regexp_full_match(trim(list_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_price, ' ') AS DECIMAL(18,4)) END) IS NULL
