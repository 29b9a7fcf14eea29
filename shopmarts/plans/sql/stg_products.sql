-- stg_products: one typed row per landed row.
SELECT product_id, sku, name AS product_name, category, sub_category,
       CASE WHEN regexp_full_match(trim(cost_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost_price, ' ') AS DECIMAL(18,4)) END AS cost_price,
       CASE WHEN regexp_full_match(trim(list_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_price, ' ') AS DECIMAL(18,4)) END AS list_price,
       supplier_id, _loaded_at, _source
FROM lnd_products
