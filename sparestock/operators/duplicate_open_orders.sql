-- Parts with two or more open (pending or sent) purchase orders.
SELECT upper(trim(part_id)) AS part_id, count(*) AS open_orders, CAST(sum(quantity_ordered) AS BIGINT) AS open_units,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date, list_sort(list(order_id)) AS order_ids
FROM purchase_orders WHERE status IN ('pending', 'sent')
GROUP BY 1 HAVING count(*) >= 2
