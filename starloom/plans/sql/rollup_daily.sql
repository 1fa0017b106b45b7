-- Roll-up to days: sales, quantity and distinct orders per calendar day.
SELECT d.full_date                       AS sale_date,
       CAST(SUM(f.line_total) AS DOUBLE) AS daily_total_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS daily_total_qty,
       COUNT(DISTINCT f.sales_order_id)  AS daily_order_count
FROM {fact_sales} f
JOIN {dim_date} d ON d.date_key = f.date_key
GROUP BY d.full_date
ORDER BY sale_date
