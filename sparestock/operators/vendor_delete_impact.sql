-- Per vendor: parts and purchase orders (all, and open ones) that would lose their vendor link.
SELECT v.vendor_id, v.vendor_name,
       (SELECT count(*) FROM shop_parts p WHERE upper(trim(p.vendor_id)) = upper(trim(v.vendor_id))) AS parts,
       (SELECT count(*) FROM purchase_orders o WHERE upper(trim(o.vendor_id)) = upper(trim(v.vendor_id))) AS orders,
       (SELECT count(*) FROM purchase_orders o WHERE upper(trim(o.vendor_id)) = upper(trim(v.vendor_id))
           AND o.status IN ('pending', 'sent')) AS open_orders
FROM shop_vendors v
