WITH deliveries AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
           order_purchase_timestamp::DATE AS start, order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
    FROM order_headers JOIN customers USING (customer_id) JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
    WHERE start IS NOT NULL AND arrived IS NOT NULL AND promised IS NOT NULL),
spans AS (
    SELECT *, ceil(epoch(arrived - start::TIMESTAMP) / 86400)::INTEGER AS days, ceil(epoch(promised - start::TIMESTAMP) / 86400)::INTEGER AS promised_days
    FROM deliveries),
routes AS (
    SELECT seller_state, customer_state, count(*) AS n, list(days ORDER BY days) AS days, sum(promised_days)::BIGINT AS total,
           100 * count(*) FILTER (arrived > promised) AS late
    FROM spans GROUP BY ALL)
SELECT seller_state, customer_state, n, days[(95 * n + 99) // 100],
       (sign(total) * ((200 * abs(total) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2), ((200 * late + n) // (2 * n) * 0.01)::DECIMAL(10, 2)
FROM routes
