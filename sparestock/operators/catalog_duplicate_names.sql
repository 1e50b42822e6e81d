-- Groups of two or more catalog parts whose name, manufacturer and vehicle type agree after trimming,
-- collapsing runs of white space (ASCII and Unicode spaces) to one space and lower-casing.
WITH n AS (
    SELECT part_id,
           lower(regexp_replace(regexp_replace(part_name, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS name_key,
           lower(regexp_replace(regexp_replace(manufacturer, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS manufacturer_key,
           lower(regexp_replace(regexp_replace(vehicle_type, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS vehicle_key
    FROM shop_parts
)
SELECT name_key, manufacturer_key, vehicle_key, count(*) AS parts, list_sort(list(part_id)) AS part_ids
FROM n GROUP BY name_key, manufacturer_key, vehicle_key HAVING count(*) >= 2
