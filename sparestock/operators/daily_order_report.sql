-- The purchase orders of 2026-06-15 : total cost of all, and count and list of those for catalog parts by vendor name.
WITH o AS (
    SELECT o.*, p.part_name, p.vehicle_type, v.vendor_name, v.address, v.phone, v.email
    FROM purchase_orders o
    JOIN shop_parts p ON upper(trim(o.part_id)) = upper(trim(p.part_id))
    LEFT JOIN shop_vendors v ON v.vendor_id = o.vendor_id
    WHERE o.order_date = DATE '2026-06-15'
)
SELECT '2026-06-15' AS date,
       CAST(coalesce((SELECT sum(total_cost) FROM purchase_orders WHERE order_date = DATE '2026-06-15'), 0) AS DECIMAL(38,2)) AS total_order_cost,
       (SELECT count(*) FROM o) AS order_count,
       coalesce((SELECT list(struct_pack(order_id := order_id, part_id := part_id, vendor_id := vendor_id,
                                         quantity_ordered := quantity_ordered, unit_cost := unit_cost, total_cost := total_cost,
                                         order_date := order_date, status := status, notes := notes, created_at := created_at,
                                         part_name := part_name, vehicle_type := vehicle_type, vendor_name := vendor_name,
                                         address := address, phone := phone, email := email)
                             ORDER BY vendor_name ASC NULLS FIRST, order_id) FROM o), []) AS orders
