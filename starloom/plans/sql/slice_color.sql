-- Slice on one exact product colour: monthly sales, quantity and orders.
SELECT d.year_month,
       CAST(SUM(f.line_total) AS DOUBLE) AS total_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS total_qty,
       COUNT(DISTINCT f.sales_order_id)  AS order_count
FROM {fact_sales} f
JOIN {dim_product} p ON p.product_key = f.product_key
JOIN {dim_date} d    ON d.date_key = f.date_key
WHERE p.color = :color
GROUP BY d.year_month
ORDER BY d.year_month
