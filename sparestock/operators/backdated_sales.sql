-- Distinct sales entered one or more calendar days after their sale date.
SELECT DISTINCT sale_id, upper(trim(part_id)) AS part_id, sale_date, created_at, total_price,
       CAST(date_diff('day', sale_date, CAST(created_at AS DATE)) AS INTEGER) AS lag_days
FROM shop_sales
WHERE created_at IS NOT NULL AND date_diff('day', sale_date, CAST(created_at AS DATE)) >= 1
