-- Vendors named by any catalog part, or by the id V00000000, ignoring case and spaces.
SELECT v.* FROM shop_vendors v
WHERE upper(trim(v.vendor_id)) IN (
    SELECT upper(trim(vendor_id)) FROM shop_parts WHERE vendor_id IS NOT NULL
    UNION SELECT 'V00000000'
)
