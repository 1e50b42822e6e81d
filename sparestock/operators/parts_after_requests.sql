-- The catalog after the part request log (clock 2026-08-01): updated_at moves only when a value changes.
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
, moves AS (
    SELECT pid, arg_max(effect = 'inserted', seq) AS present FROM o WHERE effect IN ('inserted', 'deleted') GROUP BY pid
), vals AS (
    SELECT pid,
           arg_max(struct_pack(v := part_name), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND part_name IS NOT NULL)) AS part_name,
           arg_max(struct_pack(v := vehicle_type), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND vehicle_type IS NOT NULL)) AS vehicle_type,
           arg_max(struct_pack(v := manufacturer), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND manufacturer IS NOT NULL)) AS manufacturer,
           arg_max(struct_pack(v := vid), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND vid IS NOT NULL)) AS vendor_id,
           arg_max(struct_pack(v := CAST(cents AS DECIMAL(10,2))), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND cents IS NOT NULL)) AS price,
           arg_max(struct_pack(v := current_stock), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND current_stock IS NOT NULL)) AS current_stock,
           arg_max(struct_pack(v := rack_number), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND rack_number IS NOT NULL)) AS rack_number
    FROM o WHERE effect IN ('inserted', 'updated') GROUP BY pid
), changed AS (
    SELECT DISTINCT o.pid FROM o JOIN shop_parts s ON upper(trim(s.part_id)) = o.pid
    WHERE o.effect = 'updated' AND (
        (o.part_name IS NOT NULL AND o.part_name IS DISTINCT FROM s.part_name)
        OR (o.vehicle_type IS NOT NULL AND o.vehicle_type IS DISTINCT FROM s.vehicle_type)
        OR (o.manufacturer IS NOT NULL AND o.manufacturer IS DISTINCT FROM s.manufacturer)
        OR (o.vid IS NOT NULL AND o.vid IS DISTINCT FROM s.vendor_id)
        OR (o.cents IS NOT NULL AND o.cents IS DISTINCT FROM s.price)
        OR (o.current_stock IS NOT NULL AND o.current_stock IS DISTINCT FROM s.current_stock)
        OR (o.rack_number IS NOT NULL AND o.rack_number IS DISTINCT FROM s.rack_number))
), base AS (
    SELECT upper(trim(s.part_id)) AS pid, s.*, false AS fresh FROM shop_parts s
    WHERE upper(trim(s.part_id)) NOT IN (SELECT pid FROM moves)
    UNION ALL
    SELECT pid, pid, NULL, NULL, NULL, NULL, NULL, NULL, NULL, TIMESTAMP '2026-08-01 00:00:00', TIMESTAMP '2026-08-01 00:00:00', true
    FROM moves WHERE present
)
SELECT b.part_id,
       CASE WHEN x.part_name IS NOT NULL THEN x.part_name.v ELSE b.part_name END AS part_name,
       CASE WHEN x.vehicle_type IS NOT NULL THEN x.vehicle_type.v ELSE b.vehicle_type END AS vehicle_type,
       CASE WHEN x.manufacturer IS NOT NULL THEN x.manufacturer.v ELSE b.manufacturer END AS manufacturer,
       CASE WHEN x.vendor_id IS NOT NULL THEN x.vendor_id.v ELSE b.vendor_id END AS vendor_id,
       CASE WHEN x.price IS NOT NULL THEN x.price.v ELSE b.price END AS price,
       CASE WHEN x.current_stock IS NOT NULL THEN x.current_stock.v ELSE b.current_stock END AS current_stock,
       CASE WHEN x.rack_number IS NOT NULL THEN x.rack_number.v ELSE b.rack_number END AS rack_number,
       b.created_at,
       CASE WHEN b.fresh OR b.pid IN (SELECT pid FROM changed) THEN TIMESTAMP '2026-08-01 00:00:00' ELSE b.updated_at END AS updated_at
FROM base b LEFT JOIN vals x ON x.pid = b.pid
