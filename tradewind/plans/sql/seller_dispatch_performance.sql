WITH d AS (
  SELECT oi.seller_id, o.order_delivered_carrier_date AS carrier, oi.shipping_limit_date AS lim,
         CAST(date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) AS HUGEINT) AS span
  FROM order_items oi JOIN order_headers o ON o.order_id = oi.order_id
), g AS (
  SELECT seller_id, COUNT(*) AS n_items, COUNT(carrier) AS n_dispatched,
         CAST(SUM(CASE WHEN carrier > lim THEN 1 ELSE 0 END) AS BIGINT) AS n_missed,
         SUM(span) AS s, CAST(COUNT(span) AS HUGEINT) * 3600000000 AS k
  FROM d GROUP BY 1
)
SELECT seller_id, n_items, n_dispatched, n_missed,
       CASE WHEN k > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 100 + k) // (2 * k)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_dispatch_hours
FROM g
