-- Versions of customers' attributes in load order: raw rows, then the delta by arrival.
WITH r AS (
    SELECT 0 AS part, NULL::TIMESTAMP AS arrived, source_row_id, sale_customer_id, customer_email,
           customer_first_name, customer_last_name, customer_age, customer_country, customer_postal_code
    FROM pet_sales_raw
    UNION ALL
    SELECT 1, received_at, source_row_id, sale_customer_id, customer_email,
           customer_first_name, customer_last_name, customer_age, customer_country, customer_postal_code
    FROM pet_sales_delta
), k AS (
    SELECT md5(coalesce(lower(nullif(trim(sale_customer_id, ' '), '')), '<null>') || '|'
               || lower(trim(customer_email, ' '))) AS customer_natural_key,
           row_number() OVER (ORDER BY part, arrived, source_row_id) AS place,
           source_row_id,
           nullif(trim(customer_first_name, ' '), '') AS customer_first_name,
           nullif(trim(customer_last_name, ' '), '') AS customer_last_name,
           TRY_CAST(regexp_extract(trim(customer_age, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
               AS customer_age,
           nullif(trim(customer_country, ' '), '') AS customer_country,
           nullif(trim(customer_postal_code, ' '), '') AS customer_postal_code
    FROM r
    WHERE nullif(trim(customer_email, ' '), '') IS NOT NULL
), c AS (
    SELECT *, row_number() OVER w = 1
              OR customer_first_name IS DISTINCT FROM lag(customer_first_name) OVER w
              OR customer_last_name IS DISTINCT FROM lag(customer_last_name) OVER w
              OR customer_age IS DISTINCT FROM lag(customer_age) OVER w
              OR customer_country IS DISTINCT FROM lag(customer_country) OVER w
              OR customer_postal_code IS DISTINCT FROM lag(customer_postal_code) OVER w AS starts
    FROM k
    WINDOW w AS (PARTITION BY customer_natural_key ORDER BY place)
), v AS (
    SELECT *, CAST(count_if(starts) OVER (PARTITION BY customer_natural_key ORDER BY place) AS INTEGER) AS version
    FROM c
)
SELECT customer_natural_key, version,
       max(customer_first_name) FILTER (WHERE starts) AS customer_first_name,
       max(customer_last_name) FILTER (WHERE starts) AS customer_last_name,
       max(customer_age) FILTER (WHERE starts) AS customer_age,
       max(customer_country) FILTER (WHERE starts) AS customer_country,
       max(customer_postal_code) FILTER (WHERE starts) AS customer_postal_code,
       arg_min(source_row_id, place) AS first_source_row_id,
       arg_max(source_row_id, place) AS last_source_row_id,
       version = max(version) OVER (PARTITION BY customer_natural_key) AS is_current
FROM v
GROUP BY customer_natural_key, version
