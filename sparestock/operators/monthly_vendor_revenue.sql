-- Sales revenue and units per month attributed to each catalog part's current vendor.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity, total_price FROM shop_sales),
g AS (
    SELECT p.vendor_id, strftime(s.sale_date, '%Y-%m') AS month, CAST(sum(s.quantity) AS BIGINT) AS units,
           CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT p.part_id) AS parts_sold
    FROM s JOIN shop_parts p ON s.k = upper(trim(p.part_id)) GROUP BY 1, 2
)
SELECT g.vendor_id, g.month, v.vendor_name, g.units, g.revenue, g.parts_sold
FROM g LEFT JOIN shop_vendors v ON v.vendor_id = g.vendor_id
