WITH c AS (SELECT payment_type, COUNT(*) AS cnt FROM order_payments GROUP BY payment_type),
     t AS (SELECT CAST(SUM(cnt) AS HUGEINT) AS total FROM c)
SELECT payment_type, cnt,
       CAST(CAST((2 * CAST(cnt AS HUGEINT) * 10000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS pct
FROM c, t
ORDER BY cnt DESC, payment_type ASC NULLS LAST
