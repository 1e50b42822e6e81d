-- Parts order generation would buy on 2026-06-15, with their one-decimal velocity.
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, sale_date
    FROM shop_sales WHERE sale_date >= DATE '2026-06-15' - 30
), v AS (
    SELECT k, sum(quantity) AS u, date_diff('day', min(sale_date), max(sale_date)) + 1 AS d FROM s GROUP BY k
), w AS (
    SELECT k, sign(u) * ((140 * abs(u) + d) // (2 * d)) AS tenths FROM v
)
SELECT p.part_id, p.current_stock, p.vendor_id, p.price, CAST(coalesce(w.tenths, 0) AS DOUBLE) / 10 AS weekly_avg
FROM shop_parts p LEFT JOIN w ON upper(trim(p.part_id)) = w.k
WHERE 10 * p.current_stock < coalesce(w.tenths, 0) OR (coalesce(w.tenths, 0) = 0 AND p.current_stock <= 2)
