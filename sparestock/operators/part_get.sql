-- Parts named by any sale request, ignoring case and spaces, with their vendor's contact.
SELECT p.*, v.vendor_name, v.address AS vendor_address, v.phone AS vendor_phone
FROM shop_parts p
LEFT JOIN shop_vendors v ON v.vendor_id = p.vendor_id
WHERE upper(trim(p.part_id)) IN (SELECT upper(trim(part_id)) FROM sale_requests WHERE part_id IS NOT NULL)
