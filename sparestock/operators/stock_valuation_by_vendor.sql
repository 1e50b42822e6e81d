-- Units and value on hand per catalog vendor id; parts without a vendor form the null group.
SELECT g.vendor_id, v.vendor_name, g.parts, g.units, g.value
FROM (
    SELECT upper(trim(vendor_id)) AS vendor_id, count(*) AS parts, CAST(sum(current_stock) AS BIGINT) AS units,
           CAST(sum(current_stock * price) AS DECIMAL(38,2)) AS value
    FROM shop_parts GROUP BY 1
) g
LEFT JOIN shop_vendors v ON upper(trim(v.vendor_id)) = g.vendor_id
