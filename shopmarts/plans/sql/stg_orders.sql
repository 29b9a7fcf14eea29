-- stg_orders: one typed row per landed row.
SELECT order_id, customer_id, status AS order_status,
       CASE WHEN regexp_full_match(trim(total_amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(18,4)) END AS total_amount,
       order_ts, order_date, channel, coalesce(order_discount, 0.0)::DOUBLE AS order_discount, _loaded_at, _source
FROM lnd_orders
