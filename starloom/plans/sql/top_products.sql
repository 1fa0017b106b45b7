-- The :top best-selling products over all facts, with line, orders and mean unit price.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, product_id) AS INT) AS rank,
       product_id, product_name, color, product_line,
       CAST(sales AS DOUBLE) AS total_sales, total_qty, order_count, avg_unit_price
FROM (
  SELECT p.product_id, p.name AS product_name, p.color, p.product_line,
         f.sales, f.total_qty, f.order_count, f.avg_unit_price
  FROM (
    SELECT product_key, SUM(line_total) AS sales,
           CAST(SUM(order_qty) AS BIGINT) AS total_qty,
           COUNT(DISTINCT sales_order_id) AS order_count,
           CAST(ROUND(AVG(unit_price), 2) AS DOUBLE) AS avg_unit_price
    FROM {fact_sales}
    GROUP BY product_key
  ) f
  JOIN {dim_product} p ON p.product_key = f.product_key
  ORDER BY f.sales DESC, p.product_id
  LIMIT :top
) t
ORDER BY rank
