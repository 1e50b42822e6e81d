-- Per order vendor: days from order date to each received order's first receipt in the order request log.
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
, f AS (
    SELECT order_id, arg_min(received_at, seq) AS at FROM e WHERE effect = 'updated' AND status = 'received' GROUP BY order_id
), l AS (
    SELECT o.vendor_id, date_diff('day', o.order_date, CAST(f.at AS DATE)) AS d
    FROM f JOIN purchase_orders o ON o.order_id = f.order_id
)
SELECT vendor_id, count(*) AS received_orders, avg(d) AS mean_lead_days,
       CAST(min(d) AS INTEGER) AS min_lead_days, CAST(max(d) AS INTEGER) AS max_lead_days
FROM l GROUP BY vendor_id
