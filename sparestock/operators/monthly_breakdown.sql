-- Revenue, units and transactions per sale date of June 2026 over distinct sales.
WITH s AS (SELECT DISTINCT sale_id, sale_date, quantity, total_price FROM shop_sales
           WHERE sale_date >= DATE '2026-06-01' AND sale_date < DATE '2026-07-01')
SELECT sale_date, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS transactions
FROM s GROUP BY sale_date
ORDER BY sale_date
