-- One line per vendor and part over all pending orders of known vendors.
WITH v AS (
    SELECT * FROM shop_vendors
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY vendor_name NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) = 1
), p AS (
    SELECT upper(trim(part_id)) AS k, min(part_name) AS part_name FROM shop_parts GROUP BY 1
)
SELECT v.vendor_id, upper(trim(o.part_id)) AS part_id, v.vendor_name, v.phone, v.email, p.part_name, count(*) AS orders,
       CAST(sum(o.quantity_ordered) AS BIGINT) AS units, CAST(coalesce(sum(o.total_cost), 0) AS DECIMAL(38, 2)) AS cost
FROM purchase_orders o
JOIN v ON o.vendor_id = v.vendor_id
LEFT JOIN p ON upper(trim(o.part_id)) = p.k
WHERE o.status = 'pending'
GROUP BY ALL
