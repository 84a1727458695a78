-- Lenient typing of sale date, quantity, total and unit price per raw row.
-- Unit prices use integer cents so that rounding is exact half up.
WITH c AS (
    SELECT source_row_id,
           nullif(trim(sale_date, ' '), '') AS d,
           nullif(trim(sale_quantity, ' '), '') AS q,
           nullif(trim(sale_total_price, ' '), '') AS t
    FROM pet_sales_raw
), typed AS (
    SELECT source_row_id,
           CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS sale_date,
           TRY_CAST(regexp_extract(q, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS sale_quantity,
           CASE WHEN regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')
                THEN TRY_CAST(t AS DECIMAL(18, 2)) END AS sale_total_price
    FROM c
)
SELECT source_row_id, sale_date,
       CAST(year(sale_date) AS INTEGER) AS sale_year,
       CAST(month(sale_date) AS INTEGER) AS sale_month,
       sale_quantity, sale_total_price,
       CASE WHEN sale_quantity <> 0 AND sale_total_price IS NOT NULL
            THEN CAST(sign(sale_total_price) * sign(sale_quantity)
                      * ((2 * abs(CAST(sale_total_price * 100 AS BIGINT)) + abs(sale_quantity))
                         // (2 * abs(sale_quantity))) AS DECIMAL(18, 0))
                 * CAST(0.01 AS DECIMAL(3, 2)) END AS sale_unit_price
FROM typed
