WITH d AS (
  SELECT CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
         r.review_score
  FROM order_reviews r JOIN order_headers o ON o.order_id = r.order_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT delay_days, COUNT(*) AS n_reviews, CAST(SUM(review_score) AS HUGEINT) AS s, CAST(COUNT(review_score) AS HUGEINT) AS k
  FROM d GROUP BY 1
)
SELECT delay_days, n_reviews,
       CASE WHEN k > 0 THEN CAST(CAST((2 * s * 100 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_score
FROM g ORDER BY delay_days
