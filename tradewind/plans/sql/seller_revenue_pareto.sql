WITH s AS (
  SELECT seller_id, CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS revenue
  FROM order_items GROUP BY seller_id
), r AS (
  SELECT seller_id, revenue,
         row_number() OVER (ORDER BY revenue DESC, seller_id ASC) AS rank,
         SUM(revenue) OVER (ORDER BY revenue DESC, seller_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue,
         SUM(revenue) OVER () AS total
  FROM s
)
SELECT seller_id, rank, revenue, CAST(cum_revenue AS DECIMAL(28,2)) AS cum_revenue,
       CASE WHEN total > 0 THEN CAST(CAST((2 * CAST(cum_revenue * 100 AS HUGEINT) * 10000 + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS cum_pct
FROM r
