-- New pending purchase orders at 2026-06-15 18:00 for parts under their one-decimal velocity, or unsold with at most two units.
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, sale_date
    FROM shop_sales WHERE sale_date >= DATE '2026-06-15' - 30
), v AS (
    SELECT k, sum(quantity) AS u, date_diff('day', min(sale_date), max(sale_date)) + 1 AS d FROM s GROUP BY k
), w AS (
    SELECT k, sign(u) * ((140 * abs(u) + d) // (2 * d)) AS tenths FROM v
), c AS (
    SELECT p.part_id, p.vendor_id, p.price, p.current_stock, coalesce(w.tenths, 0) AS t
    FROM shop_parts p LEFT JOIN w ON upper(trim(p.part_id)) = w.k
    WHERE 10 * p.current_stock < coalesce(w.tenths, 0) OR (coalesce(w.tenths, 0) = 0 AND p.current_stock <= 2)
), q AS (
    SELECT *, CAST(greatest(1, round((2 * CASE WHEN t = 0 THEN 10 ELSE t END - 10 * current_stock) / 10.0)) AS INTEGER) AS qty
    FROM c
)
SELECT (SELECT coalesce(max(order_id), 0) FROM purchase_orders) + row_number() OVER (ORDER BY part_id) AS order_id,
       part_id, vendor_id, qty AS quantity_ordered, price AS unit_cost, CAST(price * qty AS DECIMAL(20,2)) AS total_cost,
       DATE '2026-06-15' AS order_date, 'pending' AS status, CAST(NULL AS VARCHAR) AS notes,
       TIMESTAMP '2026-06-15 18:00:00' AS created_at
FROM q
