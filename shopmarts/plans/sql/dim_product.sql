-- dim_product: typed products with their supplier's name.
WITH stg_products AS (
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
)
SELECT p.product_id, p.sku, p.product_name AS name, p.category, p.sub_category, p.cost_price, p.list_price,
       s.supplier_name, TRUE AS is_active, TIMESTAMP '2026-07-01 12:00:00' AS _updated_at
FROM stg_products p LEFT JOIN stg_suppliers s ON p.supplier_id = s.supplier_id
