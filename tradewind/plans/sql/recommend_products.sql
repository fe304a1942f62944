WITH has AS (
    SELECT DISTINCT customer_unique_id AS person, product_id
    FROM order_items JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
    WHERE person IS NOT NULL),
links AS (
    SELECT a.product_id, b.product_id AS other, count(*) AS n
    FROM has a JOIN has b ON a.person = b.person AND a.product_id <> b.product_id GROUP BY ALL),
scores AS (
    SELECT person, other, sum(n)::BIGINT AS score
    FROM has JOIN links USING (product_id)
    WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.person = has.person AND h.product_id = links.other) GROUP BY ALL),
buyers AS (SELECT product_id AS other, count(*) AS n FROM has GROUP BY ALL)
SELECT person, row_number() OVER (PARTITION BY person ORDER BY score DESC, n DESC, other) AS position, other, score
FROM scores JOIN buyers USING (other) QUALIFY position <= 5
