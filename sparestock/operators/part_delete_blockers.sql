-- Per catalog part: distinct sales and orders of any status that block deleting it.
SELECT p.part_id, x.sales, x.orders, x.sales = 0 AND x.orders = 0 AS deletable
FROM shop_parts p, LATERAL (
    SELECT (SELECT count(DISTINCT sale_id) FROM shop_sales s WHERE upper(trim(s.part_id)) = upper(trim(p.part_id))) AS sales,
           (SELECT count(*) FROM purchase_orders o WHERE upper(trim(o.part_id)) = upper(trim(p.part_id))) AS orders
) x
