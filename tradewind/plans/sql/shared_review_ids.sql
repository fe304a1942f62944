WITH v AS (
  SELECT review_id, order_id, review_score, COUNT(*) AS copies
  FROM order_reviews
  GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
)
SELECT review_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(DISTINCT order_id) AS n_orders, COUNT(DISTINCT review_score) AS n_scores
FROM v GROUP BY review_id HAVING COUNT(*) > 1
