-- Outcome of every vendor request in seq order; existence before a request is the last insert or delete before it.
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
SELECT seq, vid AS vendor_id, action, effect, reason FROM d ORDER BY seq
