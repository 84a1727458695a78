-- Star customer dimension: first row per (customer id, e-mail) key, ranked keys.
WITH r AS (
    SELECT source_row_id,
           nullif(trim(sale_customer_id, ' '), '') AS sale_customer_id,
           nullif(trim(customer_first_name, ' '), '') AS customer_first_name,
           nullif(trim(customer_last_name, ' '), '') AS customer_last_name,
           nullif(trim(customer_email, ' '), '') AS customer_email,
           nullif(trim(customer_age, ' '), '') AS customer_age,
           nullif(trim(customer_country, ' '), '') AS customer_country,
           nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code
    FROM pet_sales_raw
), k AS (
    SELECT *, md5(coalesce(lower(sale_customer_id), '<null>') || '|'
                  || coalesce(lower(customer_email), '<null>')) AS customer_natural_key
    FROM r
    WHERE customer_email IS NOT NULL
), f AS (
    SELECT * FROM k
    QUALIFY row_number() OVER (PARTITION BY customer_natural_key ORDER BY source_row_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY customer_natural_key) AS INTEGER) AS customer_key,
       customer_natural_key,
       TRY_CAST(regexp_extract(sale_customer_id, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
           AS source_customer_id,
       customer_first_name, customer_last_name, customer_email,
       TRY_CAST(regexp_extract(customer_age, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
           AS customer_age,
       customer_country, customer_postal_code
FROM f
