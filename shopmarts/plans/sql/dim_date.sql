-- dim_date: one row per day from 2020-01-01 up to, not including, 2030-12-31.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
       isodow(d) IN (6, 7) AS is_weekend, FALSE AS is_holiday
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
