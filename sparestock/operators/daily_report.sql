-- The sales report of 2026-06-15: totals over all its distinct sales, its catalog-part transactions in entry order,
-- and its five catalog parts with most revenue.
WITH s AS (SELECT DISTINCT * FROM shop_sales WHERE sale_date = DATE '2026-06-15'),
t AS (
    SELECT s.*, p.part_id AS catalog_part_id, p.part_name, p.vehicle_type
    FROM s JOIN shop_parts p ON upper(trim(s.part_id)) = upper(trim(p.part_id))
),
tp AS (
    SELECT catalog_part_id AS part_id, part_name, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
    FROM t GROUP BY catalog_part_id, part_name
    ORDER BY revenue DESC, part_id LIMIT 5
)
SELECT '2026-06-15' AS date,
       CAST(coalesce((SELECT sum(total_price) FROM s), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce((SELECT sum(quantity) FROM s), 0) AS BIGINT) AS total_units_sold,
       (SELECT count(*) FROM s) AS total_transactions,
       coalesce((SELECT list(struct_pack(sale_id := sale_id, part_id := catalog_part_id, part_name := part_name,
                                         vehicle_type := vehicle_type, quantity := quantity, unit_price := unit_price,
                                         total_price := total_price, sale_date := sale_date)
                             ORDER BY created_at ASC NULLS FIRST, sale_id) FROM t), []) AS transactions,
       coalesce((SELECT list(struct_pack(part_id := part_id, part_name := part_name, units := units, revenue := revenue)
                             ORDER BY revenue DESC, part_id) FROM tp), []) AS top_parts
