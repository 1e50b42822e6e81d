-- Per sale date: final revenue against revenue known at day close (sales entered on a later day are late).
WITH s AS (SELECT DISTINCT sale_id, sale_date, created_at, total_price FROM shop_sales),
t AS (SELECT *, coalesce(CAST(created_at AS DATE) > sale_date, false) AS late FROM s)
SELECT sale_date,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue_final,
       CAST(coalesce(sum(total_price) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS revenue_at_close,
       count(*) FILTER (WHERE late) AS late_sales,
       CAST(sum(total_price) - coalesce(sum(total_price) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS late_revenue
FROM t GROUP BY sale_date
