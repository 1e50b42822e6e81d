-- Catalog stock after every receipt (raw status exactly 'received') of the order request log; clock 2026-08-01.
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
, rc AS (
    SELECT upper(trim(o.part_id)) AS k, sum(e.quantity_ordered) AS delta
    FROM e JOIN purchase_orders o ON o.order_id = e.order_id
    WHERE e.effect = 'updated' AND e.status = 'received'
    GROUP BY 1
)
SELECT p.part_id, CAST(p.current_stock + coalesce(rc.delta, 0) AS INTEGER) AS current_stock,
       CASE WHEN coalesce(rc.delta, 0) <> 0 THEN TIMESTAMP '2026-08-01 00:00:00' ELSE p.updated_at END AS updated_at
FROM shop_parts p LEFT JOIN rc ON rc.k = upper(trim(p.part_id))
