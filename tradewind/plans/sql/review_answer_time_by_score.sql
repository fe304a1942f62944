WITH g AS (
  SELECT review_score, COUNT(*) AS n_reviews, COUNT(review_answer_timestamp) AS n_answered,
         CAST(SUM(date_diff('microsecond', review_creation_date, review_answer_timestamp)) AS HUGEINT) AS s,
         CAST(COUNT(date_diff('microsecond', review_creation_date, review_answer_timestamp)) AS HUGEINT) * 3600000000 AS k
  FROM order_reviews GROUP BY 1
)
SELECT review_score, n_reviews, n_answered,
       CASE WHEN k > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 100 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_answer_hours
FROM g ORDER BY review_score ASC NULLS LAST
