-- upsert_single_key: customers landed by 2025-07-01 upserted with the later ones on customer_id.
WITH s AS (
    SELECT customer_id, first_name, last_name, trim(first_name || ' ' || last_name, ' ') AS full_name,
           lower(email) AS email, segment, country, city, signup_date, _loaded_at, _source
    FROM lnd_customers
), t AS (SELECT * FROM s WHERE _loaded_at <= TIMESTAMP '2025-07-01 00:00:00'),
d AS (SELECT * FROM s WHERE _loaded_at > TIMESTAMP '2025-07-01 00:00:00')
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.customer_id = t.customer_id)
UNION ALL
SELECT * FROM d
