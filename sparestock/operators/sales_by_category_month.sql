-- Monthly units and revenue by normalised vehicle type and manufacturer, with per-type and per-month subtotals.
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, sale_date, quantity, total_price FROM shop_sales),
j AS (
    SELECT strftime(s.sale_date, '%Y-%m') AS month, lower(trim(p.vehicle_type)) AS vt, lower(trim(p.manufacturer)) AS mf,
           s.quantity, s.total_price
    FROM s JOIN shop_parts p ON s.k = upper(trim(p.part_id))
)
SELECT month, vt AS vehicle_type, mf AS manufacturer, 0 AS level, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, count(*) AS transactions FROM j GROUP BY month, vt, mf
UNION ALL
SELECT month, vt, NULL, 1, CAST(sum(quantity) AS BIGINT), CAST(sum(total_price) AS DECIMAL(38,2)), count(*) FROM j GROUP BY month, vt
UNION ALL
SELECT month, NULL, NULL, 2, CAST(sum(quantity) AS BIGINT), CAST(sum(total_price) AS DECIMAL(38,2)), count(*) FROM j GROUP BY month
