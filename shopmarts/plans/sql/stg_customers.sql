-- stg_customers: one typed row per landed row.
SELECT customer_id, first_name, last_name,
       trim(first_name || ' ' || last_name, ' ') AS full_name,
       lower(email) AS email, segment, country, city, signup_date, _loaded_at, _source
FROM lnd_customers
