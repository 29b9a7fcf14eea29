-- stg_order_items: one typed row per landed row.
SELECT item_id, order_id, product_id,
       CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim(quantity, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(unit_price, ' ') AS DECIMAL(18,4)) END AS unit_price,
       CASE WHEN regexp_full_match(trim(discount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(discount, ' ') AS DECIMAL(18,4)) END AS discount_amount,
       _loaded_at, _source
FROM lnd_order_items
