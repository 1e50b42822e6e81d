-- All vendors by name ignoring case, then id.
SELECT * FROM shop_vendors ORDER BY lower(vendor_name), vendor_id
