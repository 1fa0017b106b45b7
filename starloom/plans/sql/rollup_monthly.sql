-- Roll-up to months: sales, quantity and distinct orders per calendar month.
SELECT d.year, d.month_number AS month, d.month_name, d.year_month,
       CAST(SUM(f.line_total) AS DOUBLE) AS monthly_total_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS monthly_total_qty,
       COUNT(DISTINCT f.sales_order_id)  AS monthly_order_count
FROM {fact_sales} f
JOIN {dim_date} d ON d.date_key = f.date_key
GROUP BY d.year, d.month_number, d.month_name, d.year_month
ORDER BY d.year, month
