-- Parts under their four-decimal weekly velocity (as of 2026-06-15), or unsold with at most two units.
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, sale_date
    FROM shop_sales
    WHERE sale_date >= DATE '2026-06-15' - 30
), v AS (
    SELECT k, sum(quantity) AS u, date_diff('day', min(sale_date), max(sale_date)) + 1 AS d
    FROM s GROUP BY k
), w AS (
    SELECT k, sign(u) * ((140000 * abs(u) + d) // (2 * d)) AS tenk FROM v
)
SELECT p.part_id, p.part_name, p.current_stock, p.vehicle_type, CAST(coalesce(w.tenk, 0) AS DOUBLE) / 10000 AS weekly_avg
FROM shop_parts p LEFT JOIN w ON upper(trim(p.part_id)) = w.k
WHERE 10000 * p.current_stock < coalesce(w.tenk, 0) OR (coalesce(w.tenk, 0) = 0 AND p.current_stock <= 2)
