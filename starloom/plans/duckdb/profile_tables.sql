-- Row and stored-column counts of the four extracts, with a TOTAL row.
WITH t AS (
  SELECT 'product' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 25 AS column_count FROM product
  UNION ALL SELECT 'customer_account', CAST(COUNT(*) AS BIGINT), 7 FROM customer_account
  UNION ALL SELECT 'order_header', CAST(COUNT(*) AS BIGINT), 26 FROM order_header
  UNION ALL SELECT 'order_line', CAST(COUNT(*) AS BIGINT), 11 FROM order_line
)
SELECT table_name, row_count, CAST(column_count AS INTEGER) AS column_count FROM t
UNION ALL
SELECT 'TOTAL', CAST(SUM(row_count) AS BIGINT), CAST(SUM(column_count) AS INTEGER) FROM t
