WITH g AS (
  SELECT review_score, COUNT(*) AS n_reviews,
         CAST(SUM(CASE WHEN regexp_replace(review_comment_title, '^\s+|\s+$', '', 'g') <> '' THEN 1 ELSE 0 END) AS BIGINT) AS n_title,
         CAST(SUM(CASE WHEN regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g') <> '' THEN 1 ELSE 0 END) AS BIGINT) AS n_message,
         CAST(SUM(length(review_comment_message)) AS HUGEINT) AS s, CAST(COUNT(review_comment_message) AS HUGEINT) AS k,
         CAST(MAX(length(review_comment_message)) AS INTEGER) AS max_message_chars
  FROM order_reviews GROUP BY 1
)
SELECT review_score, n_reviews, n_title, n_message,
       CASE WHEN k > 0 THEN CAST(CAST((2 * s * 100 + k) // (2 * k) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_message_chars,
       max_message_chars
FROM g
