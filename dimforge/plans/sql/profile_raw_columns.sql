-- Missing, blank and padded values of every text column, and its most frequent clean value.
WITH texts AS (
    SELECT column_name, raw
    FROM (SELECT * EXCLUDE (source_row_id) FROM pet_sales_raw)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (*))
), cleaned AS (
    SELECT column_name, raw, nullif(trim(raw, ' '), '') AS value FROM texts
), ranked AS (
    SELECT column_name, value, count(*) AS top_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS place
    FROM cleaned
    WHERE value IS NOT NULL
    GROUP BY column_name, value
), totals AS (
    SELECT column_name,
           count_if(raw IS NULL) AS null_rows,
           count_if(raw IS NOT NULL AND value IS NULL) AS blank_rows,
           count_if(value IS NOT NULL AND value != raw) AS padded_rows,
           count(DISTINCT value) AS distinct_values,
           coalesce(max(length(value)), 0) AS longest_value
    FROM cleaned
    GROUP BY column_name
)
SELECT column_name, null_rows, blank_rows, padded_rows, distinct_values,
       value AS top_value, coalesce(top_rows, 0) AS top_rows, longest_value
FROM totals
LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (column_name)
