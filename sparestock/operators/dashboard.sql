-- The shop dashboard of 2026-06-15.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, total_price, sale_date FROM shop_sales),
v AS (
    SELECT k, sum(quantity) AS u, date_diff('day', min(sale_date), max(sale_date)) + 1 AS d
    FROM s WHERE sale_date >= DATE '2026-06-15' - 30 GROUP BY k
),
w AS (SELECT k, sign(u) * ((140000 * abs(u) + d) // (2 * d)) AS tenk FROM v),
low AS (
    SELECT p.part_id, p.part_name, p.current_stock, p.vehicle_type, CAST(coalesce(w.tenk, 0) AS DOUBLE) / 10000 AS weekly_avg
    FROM shop_parts p LEFT JOIN w ON upper(trim(p.part_id)) = w.k
    WHERE 10000 * p.current_stock < coalesce(w.tenk, 0) OR (coalesce(w.tenk, 0) = 0 AND p.current_stock <= 2)
),
top AS (
    SELECT p.part_id, p.part_name, CAST(sum(s.quantity) AS BIGINT) AS qty, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS rev
    FROM s JOIN shop_parts p ON s.k = upper(trim(p.part_id))
    WHERE s.sale_date = DATE '2026-06-15'
    GROUP BY p.part_id, p.part_name
    ORDER BY qty DESC, p.part_id LIMIT 5
)
SELECT (SELECT count(*) FROM shop_parts) AS total_parts,
       CAST(coalesce((SELECT sum(current_stock * price) FROM shop_parts), 0) AS DECIMAL(38,2)) AS inventory_value,
       CAST(coalesce((SELECT sum(total_price) FROM s WHERE sale_date = DATE '2026-06-15'), 0) AS DECIMAL(38,2)) AS today_revenue,
       CAST(coalesce((SELECT sum(total_price) FROM s WHERE sale_date >= DATE '2026-06-01' AND sale_date < DATE '2026-07-01'), 0)
            AS DECIMAL(38,2)) AS month_revenue,
       (SELECT count(*) FROM low) AS low_stock_count,
       coalesce((SELECT list(struct_pack(part_id := part_id, part_name := part_name, current_stock := current_stock,
                                         vehicle_type := vehicle_type, weekly_avg := weekly_avg) ORDER BY part_id) FROM low), [])
           AS low_stock_parts,
       (SELECT count(*) FROM purchase_orders WHERE status = 'pending') AS pending_orders,
       coalesce((SELECT list(struct_pack(part_id := part_id, part_name := part_name, qty := qty, rev := rev)
                             ORDER BY qty DESC, part_id) FROM top), []) AS top_sellers_today
