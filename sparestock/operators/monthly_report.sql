-- The sales report of June 2026: totals, a per-day breakdown and the ten catalog parts with most revenue.
WITH s AS (SELECT DISTINCT * FROM shop_sales WHERE sale_date >= DATE '2026-06-01' AND sale_date < DATE '2026-07-01'),
d AS (
    SELECT sale_date, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
           count(*) AS transactions
    FROM s GROUP BY sale_date
),
tp AS (
    SELECT p.part_id, p.part_name, p.vehicle_type, CAST(sum(s.quantity) AS BIGINT) AS units_sold,
           CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue
    FROM s JOIN shop_parts p ON upper(trim(s.part_id)) = upper(trim(p.part_id))
    GROUP BY p.part_id, p.part_name, p.vehicle_type
    ORDER BY revenue DESC, p.part_id LIMIT 10
)
SELECT 2026 AS year, 6 AS month,
       CAST(coalesce((SELECT sum(total_price) FROM s), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce((SELECT sum(quantity) FROM s), 0) AS BIGINT) AS total_units_sold,
       (SELECT count(*) FROM s) AS total_transactions,
       coalesce((SELECT list(struct_pack(sale_date := strftime(sale_date, '%Y-%m-%d'), revenue := revenue, units := units,
                                         transactions := transactions) ORDER BY sale_date) FROM d), []) AS daily_breakdown,
       coalesce((SELECT list(struct_pack(part_id := part_id, part_name := part_name, vehicle_type := vehicle_type,
                                         units_sold := units_sold, revenue := revenue) ORDER BY revenue DESC, part_id) FROM tp), [])
           AS top_parts
