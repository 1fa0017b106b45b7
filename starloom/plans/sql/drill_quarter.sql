-- Drill-down to quarters: sales and quantity per year and quarter.
SELECT d.year, d.quarter, d.year_quarter,
       CAST(SUM(f.line_total) AS DOUBLE) AS total_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS total_qty
FROM {fact_sales} f
JOIN {dim_date} d ON d.date_key = f.date_key
GROUP BY d.year, d.quarter, d.year_quarter
ORDER BY d.year, d.quarter
