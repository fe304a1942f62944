WITH o AS (
    SELECT order_id, order_purchase_timestamp::DATE AS p, order_approved_at::DATE AS a,
           order_delivered_carrier_date::DATE AS c, order_delivered_customer_date::DATE AS d
    FROM order_headers
    WHERE coalesce(lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
                   AND NOT (lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL), TRUE)),
bounds AS (SELECT min(least(p, a, c, d)) AS first, max(greatest(p, a, c, d)) AS last FROM o),
days AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM bounds),
standing AS (
    SELECT day, CASE WHEN d <= day THEN 'd' WHEN c <= day THEN 'c' WHEN a <= day THEN 'a' WHEN p <= day THEN 'p' END AS stage
    FROM days LEFT JOIN o ON TRUE)
SELECT day, count_if(stage = 'p')::BIGINT AS n_purchased, count_if(stage = 'a')::BIGINT AS n_approved, count_if(stage = 'c')::BIGINT AS n_shipped
FROM standing GROUP BY day
