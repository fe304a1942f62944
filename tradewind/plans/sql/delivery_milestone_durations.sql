WITH d AS (
  SELECT order_status,
         CAST(date_diff('microsecond', order_purchase_timestamp, order_approved_at) AS HUGEINT) AS a,
         CAST(date_diff('microsecond', order_approved_at, order_delivered_carrier_date) AS HUGEINT) AS c,
         CAST(date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) AS HUGEINT) AS u
  FROM order_headers
), g AS (
  SELECT order_status, COUNT(*) AS n_orders,
         SUM(a) AS sa, CAST(COUNT(a) AS HUGEINT) * 3600000000 AS ka,
         SUM(c) AS sc, CAST(COUNT(c) AS HUGEINT) * 3600000000 AS kc,
         SUM(u) AS su, CAST(COUNT(u) AS HUGEINT) * 3600000000 AS ku
  FROM d GROUP BY 1
)
SELECT order_status, n_orders,
  CASE WHEN ka > 0 THEN CAST(CAST(sign(sa) * ((2 * abs(sa) * 100 + ka) // (2 * ka)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_approve_hours,
  CASE WHEN kc > 0 THEN CAST(CAST(sign(sc) * ((2 * abs(sc) * 100 + kc) // (2 * kc)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_carrier_hours,
  CASE WHEN ku > 0 THEN CAST(CAST(sign(su) * ((2 * abs(su) * 100 + ku) // (2 * ku)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_customer_hours
FROM g
