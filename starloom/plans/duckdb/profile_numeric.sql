-- count, mean, spread, extremes and exact quartiles of numeric columns, parsed as the
-- cleaned tables parse them (decimals of each column's type).
WITH v AS (
  SELECT 'product' AS table_name, c.column_name, c.value, c.typ FROM product,
    LATERAL (VALUES ('StandardCost', StandardCost, 4), ('ListPrice', ListPrice, 4), ('Weight', Weight, 2))
      AS c(column_name, value, typ)
  UNION ALL
  SELECT 'order_header', c.column_name, c.value, c.typ FROM order_header,
    LATERAL (VALUES ('SubTotal', SubTotal, 4), ('TaxAmt', TaxAmt, 4), ('Freight', Freight, 4),
                    ('TotalDue', TotalDue, 4)) AS c(column_name, value, typ)
  UNION ALL
  SELECT 'order_line', c.column_name, c.value, c.typ FROM order_line,
    LATERAL (VALUES ('OrderQty', CAST(OrderQty AS VARCHAR), 0), ('UnitPrice', UnitPrice, 4),
                    ('UnitPriceDiscount', UnitPriceDiscount, 4), ('LineTotal', LineTotal, 6))
      AS c(column_name, value, typ)
),
t AS (
  SELECT table_name, column_name, typ, trim(value, E' \t\n\r\x0B\x0C') AS s FROM v
),
p AS (
  SELECT table_name, column_name,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CASE typ WHEN 2 THEN CAST(round(TRY_CAST(s AS DECIMAL(38,12)), 2) AS DECIMAL(38,12))
                            WHEN 4 THEN CAST(round(TRY_CAST(s AS DECIMAL(38,12)), 4) AS DECIMAL(38,12))
                            WHEN 6 THEN CAST(round(TRY_CAST(s AS DECIMAL(38,12)), 6) AS DECIMAL(38,12))
                            ELSE CAST(round(TRY_CAST(s AS DECIMAL(38,12)), 0) AS DECIMAL(38,12)) END END AS x
  FROM t
)
SELECT table_name, column_name, CAST(COUNT(x) AS BIGINT) AS count,
       CAST(round(AVG(x), 2) AS DOUBLE) AS mean,
       round(STDDEV_SAMP(CAST(x AS DOUBLE)), 2) AS std,
       CAST(round(MIN(x), 2) AS DOUBLE) AS min,
       CAST(round(QUANTILE_CONT(x, 0.25), 2) AS DOUBLE) AS p25,
       CAST(round(QUANTILE_CONT(x, 0.5), 2) AS DOUBLE) AS p50,
       CAST(round(QUANTILE_CONT(x, 0.75), 2) AS DOUBLE) AS p75,
       CAST(round(MAX(x), 2) AS DOUBLE) AS max
FROM p GROUP BY table_name, column_name
