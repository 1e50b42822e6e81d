-- Outcome of every part request in seq order; existence before a request is the last valid insert or
-- unblocked delete before it.
WITH r AS (
    SELECT *, upper(trim(part_id)) AS pid, upper(trim(vendor_id)) AS vid, lower(trim(action)) AS act,
           TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18,6)) AS p6, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) AS exact
    FROM part_requests
), c AS (
    SELECT *, round(exact, 2) AS cents,
           (coalesce(length(pid) > 20, false) OR coalesce(length(part_name) > 150, false)
            OR coalesce(length(vehicle_type) > 50, false) OR coalesce(length(manufacturer) > 100, false)
            OR coalesce(length(vid) > 10, false) OR coalesce(length(rack_number) > 20, false)
            OR (price IS NOT NULL AND (p6 IS NULL OR abs(round(exact, 2)) > 99999999.99))) AS bad_fields,
           (pid IS NULL OR part_name IS NULL OR vehicle_type IS NULL OR manufacturer IS NULL OR price IS NULL
            OR current_stock IS NULL) AS missing,
           (part_name IS NULL AND vehicle_type IS NULL AND manufacturer IS NULL AND vendor_id IS NULL AND price IS NULL
            AND current_stock IS NULL AND rack_number IS NULL) AS all_null
    FROM r
), f AS (
    SELECT c.*,
           (c.vid IS NOT NULL AND c.vid NOT IN (SELECT upper(trim(vendor_id)) FROM shop_vendors)) AS unknown_vendor,
           (c.pid IN (SELECT upper(trim(part_id)) FROM shop_sales UNION SELECT upper(trim(part_id)) FROM purchase_orders)) AS referenced
    FROM c
), e AS (
    SELECT *, CASE WHEN act = 'insert' AND NOT missing AND NOT bad_fields AND NOT unknown_vendor THEN true
                   WHEN act = 'delete' AND NOT coalesce(referenced, false) THEN false END AS ev
    FROM f
), p AS (
    SELECT *, last_value(ev IGNORE NULLS) OVER (PARTITION BY pid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM e
), x AS (
    SELECT p.*, coalesce(p.prior, s.k IS NOT NULL) AS ex
    FROM p LEFT JOIN (SELECT DISTINCT upper(trim(part_id)) AS k FROM shop_parts) s ON s.k = p.pid
), d AS (
    SELECT *,
           CASE WHEN act = 'insert' THEN CASE WHEN missing OR bad_fields THEN 'rejected:invalid'
                                              WHEN unknown_vendor THEN 'rejected:unknown_vendor'
                                              WHEN ex THEN 'rejected:duplicate_key' ELSE 'inserted:' END
                WHEN act = 'update' THEN CASE WHEN all_null THEN 'rejected:no_fields' WHEN NOT ex THEN 'ignored:'
                                              WHEN bad_fields THEN 'rejected:invalid'
                                              WHEN unknown_vendor THEN 'rejected:unknown_vendor' ELSE 'updated:' END
                WHEN act = 'delete' THEN CASE WHEN NOT ex THEN 'ignored:' WHEN referenced THEN 'rejected:referenced'
                                              ELSE 'deleted:' END
                ELSE 'rejected:invalid' END AS outcome
    FROM x
), o AS (
    SELECT *, split_part(outcome, ':', 1) AS effect, nullif(split_part(outcome, ':', 2), '') AS reason FROM d
)
SELECT seq, pid AS part_id, action, effect, reason FROM o ORDER BY seq
