-- Per month and normalised vehicle type, the three catalog parts with most revenue.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity, total_price FROM shop_sales),
g AS (
    SELECT strftime(s.sale_date, '%Y-%m') AS month, lower(trim(p.vehicle_type)) AS vehicle_type, p.part_id, p.part_name,
           CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units
    FROM s JOIN shop_parts p ON s.k = upper(trim(p.part_id))
    GROUP BY 1, 2, p.part_id, p.part_name
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month, vehicle_type ORDER BY revenue DESC, part_id) AS INTEGER) AS rank FROM g
)
SELECT month, vehicle_type, rank, part_id, part_name, revenue, units FROM r WHERE rank <= 3
