-- dim_customer: cleaned customers with an active flag and update time.
WITH stg_customers AS (
SELECT customer_id, first_name, last_name,
       trim(first_name || ' ' || last_name, ' ') AS full_name,
       lower(email) AS email, segment, country, city, signup_date, _loaded_at, _source
FROM lnd_customers
)
SELECT customer_id, full_name, email, segment, country, city, signup_date, TRUE AS is_active,
       TIMESTAMP '2026-07-01 12:00:00' AS _updated_at
FROM stg_customers
