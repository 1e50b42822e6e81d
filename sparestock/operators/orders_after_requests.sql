-- Purchase orders after the order request log: deleted ones gone, status and notes from the last accepted update.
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
, lu AS (
    SELECT order_id, arg_max(struct_pack(st := st, notes := notes), seq) AS u FROM e WHERE effect = 'updated' GROUP BY order_id
)
SELECT o.order_id, o.part_id, o.vendor_id, o.quantity_ordered, o.unit_cost, o.total_cost, o.order_date,
       CASE WHEN lu.order_id IS NOT NULL THEN lu.u.st ELSE o.status END AS status,
       CASE WHEN lu.order_id IS NOT NULL THEN lu.u.notes ELSE o.notes END AS notes,
       o.created_at
FROM purchase_orders o LEFT JOIN lu ON lu.order_id = o.order_id
WHERE o.order_id NOT IN (SELECT order_id FROM e WHERE effect = 'deleted')
