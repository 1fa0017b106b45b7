-- Drill-down to months: sales and quantity per year, quarter and month.
SELECT d.year, d.quarter, d.month_number, d.month_name, d.year_month,
       CAST(SUM(f.line_total) AS DOUBLE) AS total_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS total_qty
FROM {fact_sales} f
JOIN {dim_date} d ON d.date_key = f.date_key
GROUP BY d.year, d.quarter, d.month_number, d.month_name, d.year_month
ORDER BY d.year, d.quarter, d.month_number
