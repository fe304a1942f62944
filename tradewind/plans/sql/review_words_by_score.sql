WITH words AS (
    SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '\p{L}+'))) AS word
    FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL)
SELECT word, count(*) AS n_reviews, count_if(review_score <= 2)::BIGINT AS n_low,
       ((sum(review_score) * 200 + count(*)) // (2 * count(*)) / 100)::DECIMAL(10, 2) AS avg_score
FROM words GROUP BY word
