WITH i AS (
  SELECT order_id, COALESCE(SUM(price), 0) + COALESCE(SUM(freight_value), 0) AS items_total
  FROM order_items GROUP BY order_id
), p AS (
  SELECT order_id, COALESCE(SUM(payment_value), 0) AS paid_total FROM order_payments GROUP BY order_id
), j AS (
  SELECT COALESCE(i.order_id, p.order_id) AS order_id, i.items_total, p.paid_total
  FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
)
SELECT order_id, CAST(items_total AS DECIMAL(28,2)) AS items_total, CAST(paid_total AS DECIMAL(28,2)) AS paid_total,
       CAST(paid_total - items_total AS DECIMAL(29,2)) AS diff
FROM j
WHERE paid_total IS NULL OR items_total IS NULL OR paid_total <> items_total
