-- Each catalog part's closing stock on every day of the shop's history: current stock minus the later days'
-- receipts (received orders by order date) plus their sales (distinct sales by the day they were entered).
WITH s AS (SELECT DISTINCT sale_id, upper(trim(part_id)) AS k, coalesce(CAST(created_at AS DATE), sale_date) AS day, quantity FROM shop_sales),
m AS (
    SELECT k, day, quantity AS sold, 0 AS received FROM s WHERE day IS NOT NULL
    UNION ALL
    SELECT upper(trim(part_id)), order_date, 0, quantity_ordered FROM purchase_orders WHERE status = 'received' AND order_date IS NOT NULL
),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM m),
t AS (SELECT k, day, sum(sold) AS sold, sum(received) AS received FROM m GROUP BY 1, 2)
SELECT p.part_id, d.day, CAST(coalesce(t.sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(t.received, 0) AS BIGINT) AS units_received,
       CAST(p.current_stock - coalesce(sum(coalesce(t.received, 0) - coalesce(t.sold, 0)) OVER (
           PARTITION BY p.part_id ORDER BY d.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS closing_stock
FROM shop_parts p CROSS JOIN d LEFT JOIN t ON upper(trim(p.part_id)) = t.k AND t.day = d.day
