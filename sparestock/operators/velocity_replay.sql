-- One-decimal weekly velocity per catalog part as of every day of June 2026, counting sales up to that day.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity FROM shop_sales),
d AS (SELECT CAST(day AS DATE) AS as_of FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(day)),
v AS (
    SELECT s.k, d.as_of, sum(s.quantity) AS u, date_diff('day', min(s.sale_date), max(s.sale_date)) + 1 AS n
    FROM d JOIN s ON s.sale_date BETWEEN d.as_of - 30 AND d.as_of
    GROUP BY s.k, d.as_of
)
SELECT p.part_id, v.as_of, CAST(v.u AS BIGINT) AS units,
       CAST(sign(v.u) * ((140 * abs(v.u) + v.n) // (2 * v.n)) AS DOUBLE) / 10 AS weekly_avg
FROM v JOIN shop_parts p ON v.k = upper(trim(p.part_id))
