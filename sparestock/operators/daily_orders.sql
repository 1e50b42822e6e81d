-- One day's (2026-06-15) purchase orders with part and the order's own vendor contact, by vendor name.
SELECT o.*, p.part_name, p.vehicle_type, v.vendor_name, v.address, v.phone, v.email
FROM purchase_orders o
JOIN shop_parts p ON upper(trim(o.part_id)) = upper(trim(p.part_id))
LEFT JOIN shop_vendors v ON v.vendor_id = o.vendor_id
WHERE o.order_date = DATE '2026-06-15'
ORDER BY v.vendor_name ASC NULLS FIRST, o.order_id
