-- Open orders at least 14 days old on 2026-06-15, with the order's own vendor name.
SELECT o.order_id, o.part_id, o.vendor_id, v.vendor_name, o.status, o.order_date, o.quantity_ordered,
       CAST(date_diff('day', o.order_date, DATE '2026-06-15') AS INTEGER) AS age_days
FROM purchase_orders o LEFT JOIN shop_vendors v ON v.vendor_id = o.vendor_id
WHERE o.status IN ('pending', 'sent') AND date_diff('day', o.order_date, DATE '2026-06-15') >= 14
