-- Per catalog part with sales: how sale prices compare with the current catalog price.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, unit_price, quantity FROM shop_sales)
SELECT p.part_id, p.price AS catalog_price, count(*) AS sales,
       count(*) FILTER (WHERE s.unit_price < p.price) AS below,
       count(*) FILTER (WHERE s.unit_price = p.price) AS at,
       count(*) FILTER (WHERE s.unit_price > p.price) AS above,
       min(s.unit_price) AS min_unit_price, max(s.unit_price) AS max_unit_price,
       CAST(coalesce(sum((p.price - s.unit_price) * s.quantity) FILTER (WHERE s.unit_price < p.price), 0) AS DECIMAL(38,2)) AS discount_value
FROM s JOIN shop_parts p ON s.k = upper(trim(p.part_id))
GROUP BY p.part_id, p.price
