-- Headline figures: each table is read once.
WITH sold AS (
  SELECT COUNT(DISTINCT sales_order_id) AS total_orders,
         CAST(ROUND(SUM(line_total), 2) AS DOUBLE) AS total_sales,
         CAST(SUM(order_qty) AS BIGINT) AS total_qty_sold
  FROM {fact_sales}
), catalogue AS (
  SELECT COUNT(*) AS total_products,
         CAST(ROUND(AVG(list_price) FILTER (WHERE list_price > 0), 2) AS DOUBLE) AS avg_list_price
  FROM {dim_product}
), buyers AS (
  SELECT COUNT(*) AS total_customers FROM {dim_customer}
), orders AS (
  SELECT CAST(ROUND(AVG(total_due), 2) AS DOUBLE) AS avg_order_value FROM {loaded_header}
)
SELECT total_products, total_customers, total_orders, total_sales, total_qty_sold, avg_list_price, avg_order_value
FROM sold CROSS JOIN catalogue CROSS JOIN buyers CROSS JOIN orders
