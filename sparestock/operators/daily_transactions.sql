-- One day's (2026-06-15) distinct sales of catalog parts with part details, in entry order.
WITH s AS (SELECT DISTINCT * FROM shop_sales WHERE sale_date = DATE '2026-06-15')
SELECT s.sale_id, p.part_id, p.part_name, p.vehicle_type, s.quantity, s.unit_price, s.total_price, s.sale_date
FROM s JOIN shop_parts p ON upper(trim(s.part_id)) = upper(trim(p.part_id))
ORDER BY s.created_at ASC NULLS FIRST, s.sale_id
