-- Roll-up to years: sales, quantity, distinct orders and distinct customers.
SELECT d.year,
       CAST(SUM(f.line_total) AS DOUBLE) AS yearly_total_sales,
       CAST(SUM(f.order_qty) AS BIGINT)  AS yearly_total_qty,
       COUNT(DISTINCT f.sales_order_id)  AS yearly_order_count,
       COUNT(DISTINCT f.customer_key)    AS unique_customers
FROM {fact_sales} f
JOIN {dim_date} d ON d.date_key = f.date_key
GROUP BY d.year
ORDER BY d.year
