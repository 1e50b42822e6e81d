-- All purchase orders (no filters) with part and the order's own vendor, newest first.
SELECT o.*, p.part_name, p.vehicle_type, v.vendor_name, v.address AS vendor_address, v.phone AS vendor_phone
FROM purchase_orders o
JOIN shop_parts p ON upper(trim(o.part_id)) = upper(trim(p.part_id))
LEFT JOIN shop_vendors v ON v.vendor_id = o.vendor_id
ORDER BY o.created_at DESC NULLS LAST, o.order_id
