-- Parts with stock and no sale dated in the 90 days up to 2026-06-15, with the value tied up.
WITH l AS (SELECT upper(trim(part_id)) AS k, max(sale_date) AS last_sale_date FROM shop_sales
           WHERE sale_date <= DATE '2026-06-15' GROUP BY 1)
SELECT p.part_id, p.part_name, p.current_stock, p.price, CAST(p.current_stock * p.price AS DECIMAL(38,2)) AS stock_value, l.last_sale_date
FROM shop_parts p LEFT JOIN l ON upper(trim(p.part_id)) = l.k
WHERE p.current_stock > 0 AND (l.last_sale_date IS NULL OR l.last_sale_date < DATE '2026-06-15' - 90)
