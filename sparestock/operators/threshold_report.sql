-- Every catalog part classified against its one-decimal weekly velocity (as of 2026-06-15).
-- Velocity in exact integer tenths: round half away from zero of 70 * units / days.
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, sale_date
    FROM shop_sales
    WHERE sale_date >= DATE '2026-06-15' - 30
), v AS (
    SELECT k, sum(quantity) AS u, date_diff('day', min(sale_date), max(sale_date)) + 1 AS d
    FROM s GROUP BY k
), w AS (
    SELECT k, sign(u) * ((140 * abs(u) + d) // (2 * d)) AS tenths FROM v
)
SELECT p.part_id, p.part_name, p.vehicle_type, p.manufacturer, p.current_stock, p.price, p.rack_number,
       vd.vendor_name, vd.address AS vendor_address, vd.phone AS vendor_phone,
       CAST(coalesce(w.tenths, 0) AS DOUBLE) / 10 AS weekly_avg,
       CAST(coalesce(w.tenths, 0) AS DOUBLE) / 10 AS threshold,
       CASE WHEN coalesce(w.tenths, 0) > 0 AND 10 * p.current_stock < coalesce(w.tenths, 0) THEN 'low'
            WHEN p.current_stock <= 2 THEN 'critical'
            ELSE 'ok' END AS status,
       CAST(greatest(0, round((2 * coalesce(w.tenths, 0) - 10 * p.current_stock) / 10.0)) AS BIGINT) AS order_qty
FROM shop_parts p
LEFT JOIN w ON upper(trim(p.part_id)) = w.k
LEFT JOIN shop_vendors vd ON vd.vendor_id = p.vendor_id
ORDER BY 10 * p.current_stock - coalesce(w.tenths, 0), p.part_id
