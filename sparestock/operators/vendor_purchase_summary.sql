-- Per order vendor and month of order date: order counts by status, units ordered and cost.
SELECT o.vendor_id, o.month, v.vendor_name, o.orders, o.pending, o.sent, o.received, o.cancelled, o.units_ordered, o.total_cost
FROM (
    SELECT vendor_id, strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
           count(*) FILTER (WHERE status = 'pending') AS pending, count(*) FILTER (WHERE status = 'sent') AS sent,
           count(*) FILTER (WHERE status = 'received') AS received, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
           CAST(sum(quantity_ordered) AS BIGINT) AS units_ordered, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(38,2)) AS total_cost
    FROM purchase_orders GROUP BY 1, 2
) o LEFT JOIN shop_vendors v ON v.vendor_id = o.vendor_id
