-- dim_product_history: versions of each product's attributes.
WITH one_per_time AS (
    SELECT * FROM lnd_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, _loaded_at ORDER BY sku DESC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST, cost_price DESC NULLS LAST, list_price DESC NULLS LAST, supplier_id DESC NULLS LAST, _source DESC NULLS LAST) = 1
),
staged AS (
    SELECT product_id, sku,
           name AS product_name,
           category,
           sub_category,
           CASE WHEN regexp_full_match(trim(cost_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cost_price, ' ') AS DECIMAL(18,4)) END AS cost_price,
           CASE WHEN regexp_full_match(trim(list_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_price, ' ') AS DECIMAL(18,4)) END AS list_price,
           supplier_id, _loaded_at
    FROM one_per_time
),
compared AS (
    SELECT *, row_number() OVER w > 1 AND sku IS NOT DISTINCT FROM lag(sku) OVER w AND product_name IS NOT DISTINCT FROM lag(product_name) OVER w AND category IS NOT DISTINCT FROM lag(category) OVER w AND sub_category IS NOT DISTINCT FROM lag(sub_category) OVER w AND cost_price IS NOT DISTINCT FROM lag(cost_price) OVER w AND list_price IS NOT DISTINCT FROM lag(list_price) OVER w AND supplier_id IS NOT DISTINCT FROM lag(supplier_id) OVER w AS unchanged
    FROM staged
    WINDOW w AS (PARTITION BY product_id ORDER BY _loaded_at NULLS FIRST)
),
history AS (
    SELECT product_id, sku, product_name, category, sub_category, cost_price, list_price, supplier_id, _loaded_at AS valid_from,
           lead(_loaded_at) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY product_id) AS is_current
    FROM compared WHERE NOT unchanged
    WINDOW w AS (PARTITION BY product_id ORDER BY _loaded_at NULLS FIRST)
)
SELECT * FROM history
