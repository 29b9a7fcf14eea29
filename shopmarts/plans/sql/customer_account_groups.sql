-- customer_account_groups: customers connected by shared email addresses.
WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, lower(email) AS email FROM lnd_customers WHERE customer_id IS NOT NULL
),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM used
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN used a ON r.other = a.customer_id JOIN used b ON a.email = b.email AND a.email != ''
),
grouped AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
