-- The stored sales table as it is.
SELECT sale_id, part_id, quantity, unit_price, total_price, sale_date, created_at FROM shop_sales
