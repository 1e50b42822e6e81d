-- The whole catalog (no filters) with vendor, one-decimal velocity as of 2026-06-15 and the low-stock flag.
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
SELECT p.*, vd.vendor_name, vd.address AS vendor_address,
       CAST(coalesce(w.tenths, 0) AS DOUBLE) / 10 AS weekly_avg_sales,
       CAST(coalesce(w.tenths, 0) AS DOUBLE) / 10 AS threshold,
       CASE WHEN coalesce(w.tenths, 0) > 0 THEN 10 * p.current_stock < w.tenths ELSE p.current_stock <= 2 END AS low_stock
FROM shop_parts p
LEFT JOIN w ON upper(trim(p.part_id)) = w.k
LEFT JOIN shop_vendors vd ON vd.vendor_id = p.vendor_id
ORDER BY lower(p.part_name), p.part_id
