-- The sales ledger (no filters): distinct sales of catalog parts with part details, newest first.
WITH s AS (SELECT DISTINCT * FROM shop_sales)
SELECT s.sale_id, p.part_id, s.quantity, s.unit_price, s.total_price, s.sale_date, s.created_at,
       p.part_name, p.vehicle_type, p.manufacturer
FROM s JOIN shop_parts p ON upper(trim(s.part_id)) = upper(trim(p.part_id))
ORDER BY s.sale_date DESC, s.created_at DESC NULLS LAST, s.sale_id
