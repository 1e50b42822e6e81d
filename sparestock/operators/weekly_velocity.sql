-- Per catalog part: units, first and last sale over the 30-day lookback from 2026-06-15 and the one-decimal weekly velocity.
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, quantity, sale_date
    FROM shop_sales
    WHERE sale_date >= DATE '2026-06-15' - 30
), v AS (
    SELECT k, sum(quantity) AS u, min(sale_date) AS f, max(sale_date) AS l,
           date_diff('day', min(sale_date), max(sale_date)) + 1 AS d
    FROM s GROUP BY k
)
SELECT p.part_id, CAST(v.u AS BIGINT) AS units, v.f AS first_sale, v.l AS last_sale,
       coalesce(CAST(sign(v.u) * ((140 * abs(v.u) + v.d) // (2 * v.d)) AS DOUBLE) / 10, 0.0) AS weekly_avg
FROM shop_parts p LEFT JOIN v ON upper(trim(p.part_id)) = v.k
