-- The ten catalog parts with most revenue in June 2026.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, total_price FROM shop_sales
           WHERE sale_date >= DATE '2026-06-01' AND sale_date < DATE '2026-07-01')
SELECT p.part_id, p.part_name, p.vehicle_type, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
       CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue
FROM s JOIN shop_parts p ON s.k = upper(trim(p.part_id))
GROUP BY p.part_id, p.part_name, p.vehicle_type
ORDER BY revenue DESC, p.part_id
LIMIT 10
