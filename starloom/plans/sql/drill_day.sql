-- Drill-down to days: the :days earliest days that have sales.
SELECT d.year, d.quarter, d.month_number, d.full_date,
       CAST(SUM(f.line_total) AS DOUBLE) AS daily_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS daily_qty
FROM {fact_sales} f
JOIN {dim_date} d ON d.date_key = f.date_key
GROUP BY d.year, d.quarter, d.month_number, d.full_date
ORDER BY d.full_date
LIMIT :days
