-- Per part and day over all distinct sales: units, revenue, transactions, and whether the part is in the catalog.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity, total_price FROM shop_sales),
c AS (SELECT upper(trim(part_id)) AS k, min(part_id) AS part_id FROM shop_parts GROUP BY 1)
SELECT coalesce(c.part_id, s.k) AS part_id, s.sale_date, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue, count(*) AS transactions, c.part_id IS NOT NULL AS in_catalog
FROM s LEFT JOIN c ON s.k = c.k
GROUP BY coalesce(c.part_id, s.k), s.sale_date, c.part_id IS NOT NULL
