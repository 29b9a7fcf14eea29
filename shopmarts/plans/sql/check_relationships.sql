-- check_relationships: fact rows whose customer, product, day or channel has no dimension row.
WITH stg_order_items AS (
SELECT item_id, order_id, product_id,
       CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ') AS DECIMAL(18,4)) END AS unit_price,
       CASE WHEN regexp_full_match(trim(discount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(discount, ' ') AS DECIMAL(18,4)) END AS discount_amount,
       _loaded_at, _source
FROM lnd_order_items
),
stg_orders AS (
SELECT order_id, customer_id, status AS order_status,
       CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(18,4)) END AS total_amount,
       order_ts, order_date, channel, coalesce(order_discount, 0.0)::DOUBLE AS order_discount, _loaded_at, _source
FROM lnd_orders
),
stg_products AS (
SELECT product_id, sku, name AS product_name, category, sub_category,
       CASE WHEN regexp_full_match(trim(cost_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost_price, ' ') AS DECIMAL(18,4)) END AS cost_price,
       CASE WHEN regexp_full_match(trim(list_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_price, ' ') AS DECIMAL(18,4)) END AS list_price,
       supplier_id, _loaded_at, _source
FROM lnd_products
),
stg_suppliers AS (
SELECT supplier_id, name AS supplier_name, country AS supplier_country,
       lower(contact_email) AS contact_email, _loaded_at, _source
FROM lnd_suppliers
),
stg_customers AS (
SELECT customer_id, first_name, last_name,
       trim(first_name || ' ' || last_name, ' ') AS full_name,
       lower(email) AS email, segment, country, city, signup_date, _loaded_at, _source
FROM lnd_customers
),
dim_product AS (
    SELECT p.product_id, p.product_name AS name, p.category, p.sub_category, p.cost_price, s.supplier_name
    FROM stg_products p LEFT JOIN stg_suppliers s ON p.supplier_id = s.supplier_id
),
dim_customer AS (SELECT customer_id, full_name, segment, country FROM stg_customers),
calendar AS (
    SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
    FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
),
fact_order_items AS (
    SELECT i.item_id, o.order_id, o.customer_id, i.product_id, c.date_key,
           o.channel AS channel_key, o.order_status, i.quantity, i.unit_price, i.discount_amount,
           CAST(i.quantity * i.unit_price AS DECIMAL(38,4)) AS gross_revenue,
           CAST(i.quantity * i.unit_price - i.discount_amount AS DECIMAL(38,4)) AS net_revenue,
           CAST(p.cost_price * i.quantity AS DECIMAL(38,4)) AS cost_of_goods,
           CAST((i.quantity * i.unit_price - i.discount_amount) - p.cost_price * i.quantity AS DECIMAL(38,4)) AS gross_margin,
           i._loaded_at
    FROM stg_order_items i
    JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_product p ON i.product_id = p.product_id
    LEFT JOIN calendar c ON o.order_date = c.full_date
)
SELECT 'customer_id' AS column_name, f.item_id, f.customer_id AS value FROM fact_order_items f
WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT 'product_id', f.item_id, f.product_id FROM fact_order_items f
WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products d WHERE d.product_id = f.product_id)
UNION ALL
SELECT 'date_key', f.item_id, CAST(f.date_key AS VARCHAR) FROM fact_order_items f
WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendar d WHERE d.date_key = f.date_key)
UNION ALL
SELECT 'channel_key', f.item_id, f.channel_key FROM fact_order_items f
WHERE f.channel_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channel_lookup d WHERE d.channel_key = f.channel_key)
