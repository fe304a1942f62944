WITH pairs AS (
  SELECT DISTINCT order_id, seller_id FROM order_items
), g AS (
  SELECT p.seller_id, date_trunc('month', r.review_creation_date) AS month, COUNT(*) AS n_reviews,
         CAST(SUM(r.review_score) AS HUGEINT) AS s, CAST(COUNT(r.review_score) AS HUGEINT) AS k
  FROM order_reviews r JOIN pairs p ON p.order_id = r.order_id
  GROUP BY 1, 2
)
SELECT seller_id, month, n_reviews,
       CASE WHEN k > 0 THEN CAST(CAST((2 * s * 100 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_score
FROM g
