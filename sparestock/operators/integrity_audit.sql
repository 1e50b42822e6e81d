-- Key and reference violations across the stored shop tables, one row per (check, offending value).
WITH pk AS (SELECT DISTINCT upper(trim(part_id)) AS k FROM shop_parts),
vk AS (SELECT DISTINCT upper(trim(vendor_id)) AS k FROM shop_vendors)
SELECT 'vendor_key_repeated' AS "check", upper(trim(vendor_id)) AS value, count(*) AS "rows"
FROM shop_vendors GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'part_key_repeated', upper(trim(part_id)), count(*) FROM shop_parts GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'order_key_repeated', CAST(order_id AS VARCHAR), count(*) FROM purchase_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'sale_key_conflict', CAST(sale_id AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM shop_sales) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'part_vendor_orphan', upper(trim(vendor_id)), count(*) FROM shop_parts
WHERE vendor_id IS NOT NULL AND upper(trim(vendor_id)) NOT IN (SELECT k FROM vk) GROUP BY 2
UNION ALL
SELECT 'order_vendor_orphan', upper(trim(vendor_id)), count(*) FROM purchase_orders
WHERE vendor_id IS NOT NULL AND upper(trim(vendor_id)) NOT IN (SELECT k FROM vk) GROUP BY 2
UNION ALL
SELECT 'sale_part_orphan', upper(trim(part_id)), count(DISTINCT sale_id) FROM shop_sales
WHERE upper(trim(part_id)) NOT IN (SELECT k FROM pk) GROUP BY 2
UNION ALL
SELECT 'order_part_orphan', upper(trim(part_id)), count(*) FROM purchase_orders
WHERE upper(trim(part_id)) NOT IN (SELECT k FROM pk) GROUP BY 2
