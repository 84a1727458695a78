-- Rows of the staged raw table.
SELECT CAST(count(*) AS BIGINT) AS raw_rows FROM pet_sales_raw
