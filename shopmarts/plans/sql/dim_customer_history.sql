-- dim_customer_history: versions of each customer's attributes.
WITH one_per_time AS (
    SELECT * FROM lnd_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST, _source DESC NULLS LAST) = 1
),
staged AS (
    SELECT customer_id, trim(first_name || ' ' || last_name, ' ') AS full_name,
           lower(email) AS email,
           segment,
           country,
           city,
           signup_date, _loaded_at
    FROM one_per_time
),
compared AS (
    SELECT *, row_number() OVER w > 1 AND full_name IS NOT DISTINCT FROM lag(full_name) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w AND segment IS NOT DISTINCT FROM lag(segment) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w AS unchanged
    FROM staged
    WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at NULLS FIRST)
),
history AS (
    SELECT customer_id, full_name, email, segment, country, city, signup_date, _loaded_at AS valid_from,
           lead(_loaded_at) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current
    FROM compared WHERE NOT unchanged
    WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at NULLS FIRST)
)
SELECT * FROM history
