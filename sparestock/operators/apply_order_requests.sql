-- Outcome of every order request applied in seq order: an order exists until its first delete.
WITH r AS (
    SELECT *, lower(trim(action)) AS act, lower(trim(status)) AS st FROM order_requests
), fd AS (
    SELECT order_id, min(seq) AS first_delete FROM r WHERE act = 'delete' GROUP BY order_id
), d AS (
    SELECT r.*, o.quantity_ordered,
           (r.order_id IS NOT NULL AND o.order_id IS NOT NULL AND (fd.first_delete IS NULL OR r.seq <= fd.first_delete)) AS ex
    FROM r LEFT JOIN purchase_orders o ON o.order_id = r.order_id LEFT JOIN fd ON fd.order_id = r.order_id
), e AS (
    SELECT *, CASE WHEN NOT ex THEN 'ignored'
                   WHEN act = 'delete' THEN 'deleted'
                   WHEN act = 'update' AND st IN ('pending', 'sent', 'received', 'cancelled') THEN 'updated'
                   ELSE 'rejected' END AS effect
    FROM d
)
SELECT seq, order_id, action, effect, CASE WHEN effect = 'rejected' THEN 'invalid' END AS reason,
       CASE WHEN effect = 'updated' THEN st END AS status,
       CAST(CASE WHEN effect = 'updated' AND status = 'received' THEN quantity_ordered ELSE 0 END AS INTEGER) AS restocked
FROM e
ORDER BY seq
