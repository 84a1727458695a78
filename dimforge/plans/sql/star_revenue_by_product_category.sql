-- Star totals per (product category, pet category): each fact reaches the
-- categories of its product's first raw row; facts without a product drop out.
WITH r AS (
    SELECT source_row_id,
           nullif(trim(product_name, ' '), '') AS product_name,
           nullif(trim(product_category, ' '), '') AS product_category,
           nullif(trim(pet_category, ' '), '') AS pet_category,
           TRY_CAST(regexp_extract(nullif(trim(sale_quantity, ' '), ''), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1)
                    AS INTEGER) AS qty,
           CASE WHEN regexp_matches(nullif(trim(sale_total_price, ' '), ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
                THEN TRY_CAST(nullif(trim(sale_total_price, ' '), '') AS DECIMAL(18, 2)) END AS total,
           md5(coalesce(lower(nullif(trim(sale_product_id, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_name, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_category, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(pet_category, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_price, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_quantity, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_weight, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_color, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_size, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_brand, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_material, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_description, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_release_date, ' '), '')), '<null>')
                  || '|' || coalesce(lower(nullif(trim(product_expiry_date, ' '), '')), '<null>')) AS nk
    FROM pet_sales_raw
), f AS (
    SELECT nk, product_category, pet_category
    FROM r
    WHERE product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nk ORDER BY source_row_id) = 1
)
SELECT f.product_category AS product_category_name,
       f.pet_category AS pet_category_name,
       CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(r.qty) AS BIGINT) AS items_sold,
       CAST(sum(r.total) AS DECIMAL(28, 2)) AS revenue
FROM r
JOIN f ON r.nk = f.nk AND r.product_name IS NOT NULL
GROUP BY 1, 2
