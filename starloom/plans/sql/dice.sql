-- Dice over colours, a date range and the online channel: the top :top
-- product, colour, month and customer-account combinations by sales.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales_exact DESC, product_name, color, month,
                                        customer_account) AS INT) AS rank,
       product_name, color, month, customer_account,
       CAST(total_sales_exact AS DOUBLE) AS total_sales, total_qty
FROM (
  SELECT p.name AS product_name, p.color, d.year_month AS month,
         c.account_number AS customer_account,
         SUM(f.line_total) AS total_sales_exact,
         CAST(SUM(f.order_qty) AS BIGINT) AS total_qty
  FROM {fact_sales} f
  JOIN {dim_product} p  ON p.product_key = f.product_key
  JOIN {dim_customer} c ON c.customer_key = f.customer_key
  JOIN {dim_date} d     ON d.date_key = f.date_key
  WHERE array_contains(:colors, p.color)
    AND d.full_date BETWEEN CAST(:date_from AS DATE) AND CAST(:date_to AS DATE)
    AND f.online_order_flag = 1
  GROUP BY p.name, p.color, d.year_month, c.account_number
  ORDER BY total_sales_exact DESC, product_name, color, month, customer_account
  LIMIT :top
) t
ORDER BY rank
