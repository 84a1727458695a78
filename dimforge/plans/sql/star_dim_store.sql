-- Star store dimension: first row per store key over seven store columns.
WITH r AS (
    SELECT source_row_id,
           nullif(trim(store_name, ' '), '') AS store_name,
           nullif(trim(store_location, ' '), '') AS store_location,
           nullif(trim(store_city, ' '), '') AS store_city,
           nullif(trim(store_state, ' '), '') AS store_state,
           nullif(trim(store_country, ' '), '') AS store_country,
           nullif(trim(store_phone, ' '), '') AS store_phone,
           nullif(trim(store_email, ' '), '') AS store_email
    FROM pet_sales_raw
), k AS (
    SELECT *, md5(coalesce(lower(store_name), '<null>') || '|' || coalesce(lower(store_location), '<null>')
                  || '|' || coalesce(lower(store_city), '<null>') || '|' || coalesce(lower(store_state), '<null>')
                  || '|' || coalesce(lower(store_country), '<null>') || '|' || coalesce(lower(store_phone), '<null>')
                  || '|' || coalesce(lower(store_email), '<null>')) AS store_natural_key
    FROM r
    WHERE store_name IS NOT NULL
), f AS (
    SELECT * FROM k
    QUALIFY row_number() OVER (PARTITION BY store_natural_key ORDER BY source_row_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY store_natural_key) AS INTEGER) AS store_key,
       store_natural_key, store_name, store_location, store_city, store_state, store_country,
       store_phone, store_email
FROM f
