-- Per catalog part: weekly demand since its own first sale, up to 2026-06-15, and its segment by average demand
-- interval (cut 1.32) and squared coefficient of variation of non-zero weeks (cut 0.49).
WITH s AS (
    SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity FROM shop_sales
    WHERE sale_date <= DATE '2026-06-15'
),
w AS (SELECT k, floor(date_diff('day', sale_date, DATE '2026-06-15') / 7) AS week, sum(quantity) AS units FROM s GROUP BY 1, 2),
st AS (
    SELECT k, max(week) + 1 AS weeks, count(*) FILTER (units > 0) AS n, avg(units) FILTER (units > 0) AS mean_size,
           var_pop(units) FILTER (units > 0) AS var_size, sum(units) FILTER (units > 0) AS total
    FROM w GROUP BY k
),
f AS (
    SELECT p.part_id, coalesce(st.n, 0) AS n, st.total, st.weeks / nullif(st.n, 0) AS adi, st.weeks,
           st.var_size / (st.mean_size * st.mean_size) AS cv2
    FROM shop_parts p LEFT JOIN st ON st.k = upper(trim(p.part_id))
)
SELECT part_id, CAST(n AS BIGINT) AS weeks_with_demand, coalesce(CAST(total AS DOUBLE) / weeks, 0) AS mean_weekly_units,
       CAST(adi AS DOUBLE) AS adi, CAST(cv2 AS DOUBLE) AS cv2,
       CASE WHEN n = 0 THEN 'no_demand' WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
            WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS segment
FROM f
