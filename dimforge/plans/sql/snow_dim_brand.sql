-- Snowflake brand lookup: distinct clean brands, case-sensitive, ranked.
WITH v AS (SELECT DISTINCT nullif(trim(product_brand, ' '), '') AS brand_name FROM pet_sales_raw)
SELECT CAST(row_number() OVER (ORDER BY brand_name) AS INTEGER) AS brand_key, brand_name
FROM v
WHERE brand_name IS NOT NULL
