-- The vendor table after the vendor request log (clock 2026-08-01).
WITH r AS (
    SELECT *, upper(trim(vendor_id)) AS vid, lower(trim(action)) AS act,
           (coalesce(length(upper(trim(vendor_id))) > 10, false) OR coalesce(length(vendor_name) > 100, false)
            OR coalesce(length(contact_person) > 100, false) OR coalesce(length(phone) > 20, false)
            OR coalesce(length(email) > 100, false) OR coalesce(length(city) > 50, false)) AS too_big
    FROM vendor_requests
), e AS (
    SELECT *, CASE WHEN act = 'insert' AND NOT (vid IS NULL OR vendor_name IS NULL OR too_big) THEN true
                   WHEN act = 'delete' THEN false END AS ev
    FROM r
), p AS (
    SELECT *, last_value(ev IGNORE NULLS) OVER (PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM e
), x AS (
    SELECT p.*, coalesce(p.prior, s.k IS NOT NULL) AS ex
    FROM p LEFT JOIN (SELECT DISTINCT upper(trim(vendor_id)) AS k FROM shop_vendors) s ON s.k = p.vid
), d AS (
    SELECT *,
           CASE WHEN act = 'insert' THEN CASE WHEN vid IS NULL OR vendor_name IS NULL OR too_big THEN 'rejected'
                                              WHEN ex THEN 'rejected' ELSE 'inserted' END
                WHEN act = 'update' THEN CASE WHEN vendor_name IS NULL AND contact_person IS NULL AND phone IS NULL AND email IS NULL
                                                   AND address IS NULL AND city IS NULL THEN 'rejected'
                                              WHEN NOT ex THEN 'ignored' WHEN too_big THEN 'rejected' ELSE 'updated' END
                WHEN act = 'delete' THEN CASE WHEN ex THEN 'deleted' ELSE 'ignored' END
                ELSE 'rejected' END AS effect,
           CASE WHEN act = 'insert' THEN CASE WHEN vid IS NULL OR vendor_name IS NULL OR too_big THEN 'invalid'
                                              WHEN ex THEN 'duplicate_key' END
                WHEN act = 'update' THEN CASE WHEN vendor_name IS NULL AND contact_person IS NULL AND phone IS NULL AND email IS NULL
                                                   AND address IS NULL AND city IS NULL THEN 'no_fields'
                                              WHEN NOT ex THEN NULL WHEN too_big THEN 'invalid' END
                WHEN act = 'delete' THEN NULL
                ELSE 'invalid' END AS reason
    FROM x
)
, moves AS (
    SELECT vid, arg_max(effect = 'inserted', seq) AS present FROM d WHERE effect IN ('inserted', 'deleted') GROUP BY vid
), vals AS (
    SELECT vid,
           arg_max(struct_pack(v := vendor_name), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND vendor_name IS NOT NULL)) AS vendor_name,
           arg_max(struct_pack(v := contact_person), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND contact_person IS NOT NULL)) AS contact_person,
           arg_max(struct_pack(v := phone), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND phone IS NOT NULL)) AS phone,
           arg_max(struct_pack(v := email), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND email IS NOT NULL)) AS email,
           arg_max(struct_pack(v := address), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND address IS NOT NULL)) AS address,
           arg_max(struct_pack(v := city), seq) FILTER (WHERE effect = 'inserted' OR (effect = 'updated' AND city IS NOT NULL)) AS city
    FROM d WHERE effect IN ('inserted', 'updated') GROUP BY vid
), base AS (
    SELECT upper(trim(v.vendor_id)) AS vid, v.* FROM shop_vendors v
    WHERE upper(trim(v.vendor_id)) NOT IN (SELECT vid FROM moves)
    UNION ALL
    SELECT vid, vid, NULL, NULL, NULL, NULL, NULL, NULL, TIMESTAMP '2026-08-01 00:00:00' FROM moves WHERE present
)
SELECT b.vendor_id,
       CASE WHEN x.vendor_name IS NOT NULL THEN x.vendor_name.v ELSE b.vendor_name END AS vendor_name,
       CASE WHEN x.contact_person IS NOT NULL THEN x.contact_person.v ELSE b.contact_person END AS contact_person,
       CASE WHEN x.phone IS NOT NULL THEN x.phone.v ELSE b.phone END AS phone,
       CASE WHEN x.email IS NOT NULL THEN x.email.v ELSE b.email END AS email,
       CASE WHEN x.address IS NOT NULL THEN x.address.v ELSE b.address END AS address,
       CASE WHEN x.city IS NOT NULL THEN x.city.v ELSE b.city END AS city,
       b.created_at
FROM base b LEFT JOIN vals x ON x.vid = b.vid
