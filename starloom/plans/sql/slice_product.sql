-- Slice on one product name (every product sharing it): sales per year and month.
SELECT year, month_name, total_sales, total_qty
FROM (
  SELECT d.year, d.month_name, d.month_number,
         CAST(SUM(f.line_total) AS DOUBLE) AS total_sales,
         CAST(SUM(f.order_qty) AS BIGINT)  AS total_qty
  FROM {fact_sales} f
  JOIN {dim_product} p ON p.product_key = f.product_key
  JOIN {dim_date} d    ON d.date_key = f.date_key
  WHERE p.name = :name
  GROUP BY d.year, d.month_name, d.month_number
) s
ORDER BY year, month_number
