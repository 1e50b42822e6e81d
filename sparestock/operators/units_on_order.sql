-- Per catalog part: open purchase orders and their units beside stock, status and suggested quantity (as of 2026-06-15).
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, sale_date
    FROM shop_sales WHERE sale_date >= DATE '2026-06-15' - 30
), v AS (
    SELECT k, sum(quantity) AS u, date_diff('day', min(sale_date), max(sale_date)) + 1 AS d FROM s GROUP BY k
), w AS (
    SELECT k, sign(u) * ((140 * abs(u) + d) // (2 * d)) AS tenths FROM v
), o AS (
    SELECT upper(trim(part_id)) AS k, count(*) AS n, sum(quantity_ordered) AS q
    FROM purchase_orders WHERE status IN ('pending', 'sent') GROUP BY 1
)
SELECT p.part_id, p.current_stock, coalesce(o.n, 0) AS open_orders, CAST(coalesce(o.q, 0) AS BIGINT) AS open_units,
       CASE WHEN coalesce(w.tenths, 0) > 0 AND 10 * p.current_stock < coalesce(w.tenths, 0) THEN 'low'
            WHEN p.current_stock <= 2 THEN 'critical' ELSE 'ok' END AS status,
       CAST(greatest(0, round((2 * coalesce(w.tenths, 0) - 10 * p.current_stock) / 10.0)) AS BIGINT) AS order_qty
FROM shop_parts p
LEFT JOIN w ON upper(trim(p.part_id)) = w.k
LEFT JOIN o ON upper(trim(p.part_id)) = o.k
