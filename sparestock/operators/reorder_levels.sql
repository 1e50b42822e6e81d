-- Reorder level per catalog part over its vendor's delivery time (95 % of all spans in the year to 2026-06-30), and what to order now.
WITH taken AS (
    SELECT o.vendor_id, date_diff('day', o.order_date, CAST(r.arrived AS DATE)) AS days
    FROM purchase_orders o
    JOIN (SELECT order_id, min(received_at) AS arrived FROM order_receipts GROUP BY 1) r ON o.order_id = r.order_id
), lead_times AS (
    SELECT vendor_id, quantile_disc(days, 0.5) AS days FROM taken WHERE vendor_id IS NOT NULL GROUP BY 1
), planned AS (
    SELECT row_number() OVER () AS n, p.part_id, upper(trim(p.part_id)) AS k, p.current_stock,
           CAST(least(greatest(coalesce(l.days, (SELECT quantile_disc(days, 0.5) FROM taken), 7), 1), 365) AS INTEGER) AS lead_days
    FROM shop_parts p LEFT JOIN lead_times l ON p.vendor_id = l.vendor_id
), daily AS (
    SELECT k, sale_date, sum(quantity) AS units
    FROM (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity FROM shop_sales) GROUP BY ALL
), so_far AS (
    -- Units sold from the first day up to and including day d; day 0 is the one before the year.
    SELECT p.n, p.lead_days, d.d, sum(coalesce(s.units, 0)) OVER (PARTITION BY p.n ORDER BY d.d) AS units
    FROM planned p CROSS JOIN range(0, 366) d(d)
    LEFT JOIN daily s ON s.k = p.k AND d.d > 0 AND s.sale_date = DATE '2026-06-30' - 365 + CAST(d.d AS INTEGER)
), spans AS (
    SELECT b.n, e.units - b.units AS units, row_number() OVER (PARTITION BY b.n ORDER BY e.units - b.units) AS place, 366 - b.lead_days AS spans
    FROM so_far b JOIN so_far e ON e.n = b.n AND e.d = b.d + b.lead_days
), levels AS (
    SELECT n, greatest(min(units), 0) AS level FROM spans WHERE 100 * place >= 95 * spans GROUP BY n
), coming AS (
    SELECT upper(trim(part_id)) AS k, sum(quantity_ordered) AS units FROM purchase_orders WHERE status IN ('pending', 'sent') GROUP BY 1
)
SELECT p.part_id, p.lead_days, CAST(l.level AS BIGINT) AS reorder_level, p.current_stock, CAST(coalesce(c.units, 0) AS BIGINT) AS on_order,
       CAST(greatest(0, l.level - p.current_stock - coalesce(c.units, 0)) AS BIGINT) AS order_qty
FROM planned p JOIN levels l ON p.n = l.n LEFT JOIN coming c ON p.k = c.k
