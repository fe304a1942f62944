SELECT order_status, COUNT(*) AS cnt
FROM order_headers
GROUP BY order_status
ORDER BY cnt DESC, order_status ASC NULLS LAST
