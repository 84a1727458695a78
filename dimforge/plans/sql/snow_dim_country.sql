-- Snowflake country lookup: distinct clean countries of four columns, ranked.
WITH v AS (
    SELECT nullif(trim(customer_country, ' '), '') AS country_name FROM pet_sales_raw
    UNION SELECT nullif(trim(seller_country, ' '), '') FROM pet_sales_raw
    UNION SELECT nullif(trim(store_country, ' '), '') FROM pet_sales_raw
    UNION SELECT nullif(trim(supplier_country, ' '), '') FROM pet_sales_raw
)
SELECT CAST(row_number() OVER (ORDER BY country_name) AS INTEGER) AS country_key, country_name
FROM v
WHERE country_name IS NOT NULL
