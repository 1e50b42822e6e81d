-- Parts holding at least 1% of all positive units sold (distinct sales), with exact unit counts.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS part_id, quantity FROM shop_sales WHERE quantity > 0),
p AS (SELECT part_id, CAST(sum(quantity) AS BIGINT) AS est_units FROM s GROUP BY part_id)
SELECT part_id, est_units FROM p WHERE est_units >= 0.01 * (SELECT sum(est_units) FROM p)
