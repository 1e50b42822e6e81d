-- Part inserts of the request log loaded into the catalog: valid fields, a known vendor or none, a new id;
-- the first such insert per id wins; omitted price and stock default to 0 (clock 2026-08-01).
WITH r AS (
    SELECT seq, upper(trim(part_id)) AS part_id, part_name, vehicle_type, manufacturer, upper(trim(vendor_id)) AS vendor_id,
           price AS raw_price, round(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)), 2) AS cents, current_stock, rack_number
    FROM part_requests WHERE lower(trim(action)) = 'insert'
), ok AS (
    SELECT * FROM r
    WHERE part_id IS NOT NULL AND part_name IS NOT NULL AND vehicle_type IS NOT NULL AND manufacturer IS NOT NULL
      AND length(part_id) <= 20 AND length(part_name) <= 150 AND length(vehicle_type) <= 50 AND length(manufacturer) <= 100
      AND (raw_price IS NULL OR (cents IS NOT NULL AND abs(cents) <= 99999999.99))
      AND (vendor_id IS NULL OR vendor_id IN (SELECT upper(trim(vendor_id)) FROM shop_vendors))
      AND part_id NOT IN (SELECT upper(trim(part_id)) FROM shop_parts)
), first AS (
    SELECT *, row_number() OVER (PARTITION BY part_id ORDER BY seq) AS n FROM ok
)
SELECT part_id, part_name, vehicle_type, manufacturer, vendor_id, CAST(coalesce(cents, 0) AS DECIMAL(10,2)) AS price,
       coalesce(current_stock, 0) AS current_stock, rack_number,
       TIMESTAMP '2026-08-01 00:00:00' AS created_at, TIMESTAMP '2026-08-01 00:00:00' AS updated_at
FROM first WHERE n = 1
