WITH payments AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS sold, (payment_value * 100)::HUGEINT AS cents,
           greatest(coalesce(payment_installments, 1), 1)::HUGEINT AS k
    FROM (SELECT DISTINCT * FROM order_payments) JOIN order_headers USING (order_id)
    WHERE payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
installments AS (
    SELECT sold + to_months(i::INTEGER - 1) AS month,
           sign(cents) * ((2 * abs(cents) * i + k) // (2 * k) - (2 * abs(cents) * (i - 1) + k) // (2 * k)) AS cents
    FROM (SELECT *, unnest(range(1, k::BIGINT + 1)) AS i FROM payments)),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM installments),
sums AS (
    SELECT m.month, coalesce((SELECT sum(cents) FROM payments WHERE sold = m.month), 0)::HUGEINT AS sold,
           coalesce((SELECT sum(cents) FROM installments i WHERE i.month = m.month), 0)::HUGEINT AS due
    FROM months m)
SELECT month, (sold * 0.01)::DECIMAL(28, 2), (due * 0.01)::DECIMAL(28, 2), (sum(sold - due) OVER (ORDER BY month) * 0.01)::DECIMAL(28, 2)
FROM sums
