SELECT review_id, order_id, CAST(review_score AS VARCHAR) AS review_score, review_comment_title, review_comment_message,
       strftime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
       strftime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
FROM order_reviews
