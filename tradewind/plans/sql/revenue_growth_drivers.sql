WITH items AS (
    SELECT coalesce(product_category_name_english, '(unknown)') AS category, product_id, year(order_purchase_timestamp) AS y, (price * 100)::HUGEINT AS cents
    FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)
         LEFT JOIN product_category_name_translation USING (product_category_name)
    WHERE price IS NOT NULL AND y IN (2018, 2019)),
by_product AS (
    SELECT category, product_id, count(*) FILTER (y = 2018)::HUGEINT AS n0, count(*) FILTER (y = 2019)::HUGEINT AS n1,
           coalesce(sum(cents) FILTER (y = 2018), 0)::HUGEINT AS r0, coalesce(sum(cents) FILTER (y = 2019), 0)::HUGEINT AS r1
    FROM items GROUP BY ALL),
terms AS (
    SELECT *, r1 * n0 - r0 * n1 AS x, CASE WHEN n0 > 0 AND n1 > 0 THEN sign(x) * ((2 * abs(x) + n0) // (2 * n0)) ELSE 0 END AS price_effect
    FROM by_product),
by_category AS (
    SELECT category, sum(n0)::HUGEINT AS n0, sum(n1)::HUGEINT AS n1, sum(r0)::HUGEINT AS r0, sum(r1)::HUGEINT AS r1, sum(price_effect)::HUGEINT AS price_effect
    FROM terms GROUP BY ALL),
volumes AS (
    SELECT *, CASE WHEN n0 = 0 THEN r1 - r0 ELSE sign(n1 - n0) * sign(r0) * ((2 * abs(n1 - n0) * abs(r0) + n0) // (2 * n0)) END AS volume_effect
    FROM by_category)
SELECT category, n0::BIGINT, n1::BIGINT, (r0 * 0.01)::DECIMAL(28, 2), (r1 * 0.01)::DECIMAL(28, 2), (volume_effect * 0.01)::DECIMAL(28, 2),
       (price_effect * 0.01)::DECIMAL(28, 2), ((r1 - r0 - volume_effect - price_effect) * 0.01)::DECIMAL(28, 2)
FROM volumes
