-- Counts of outcomes and rejection reasons of the four request logs, each applied alone to the stored tables.
SELECT 'sale' AS log, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS effect, reason AS reason, count(*) AS requests FROM (
    WITH RECURSIVE r AS (
        SELECT seq, received_at, upper(trim(part_id)) AS part_id, quantity, coalesce(sale_date, CAST(received_at AS DATE)) AS sale_date,
               TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,6)) AS p6, TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,18)) AS exact
        FROM sale_requests
    ), v AS (
        SELECT *, round(exact, 2) AS cents, round(p6 * quantity, 2) AS total FROM r
    ), opening AS (
        SELECT upper(trim(part_id)) AS k, arg_min(current_stock, part_id) AS opening FROM shop_parts GROUP BY 1
    ), checked AS (
        SELECT v.*, o.opening,
               (v.part_id IS NULL OR v.quantity IS NULL OR v.p6 IS NULL
                OR abs(v.cents) > 99999999.99 OR abs(v.total) > 99999999.99) AS invalid
        FROM v LEFT JOIN opening o ON o.k = v.part_id
    ), cand AS (
        SELECT seq, part_id, quantity, opening, row_number() OVER (PARTITION BY part_id ORDER BY seq) AS rn
        FROM checked WHERE NOT invalid AND opening IS NOT NULL
    ), walk(part_id, rn, seq, stock_after, accepted, available) AS (
        SELECT part_id, rn, seq,
               CASE WHEN quantity <= opening THEN opening - quantity ELSE opening END,
               quantity <= opening,
               CASE WHEN quantity > opening THEN opening END
        FROM cand WHERE rn = 1
        UNION ALL
        SELECT c.part_id, c.rn, c.seq,
               CASE WHEN c.quantity <= w.stock_after THEN w.stock_after - c.quantity ELSE w.stock_after END,
               c.quantity <= w.stock_after,
               CASE WHEN c.quantity > w.stock_after THEN w.stock_after END
        FROM walk w JOIN cand c ON c.part_id = w.part_id AND c.rn = w.rn + 1
    )
    , decided AS (
        SELECT c.seq, c.part_id, c.quantity,
               CASE WHEN abs(c.cents) <= 99999999.99 THEN CAST(c.cents AS DECIMAL(10,2)) END AS unit_price,
               c.sale_date, coalesce(w.accepted, false) AS accepted,
               CASE WHEN c.invalid THEN 'invalid' WHEN c.opening IS NULL THEN 'part_not_found'
                    WHEN NOT w.accepted THEN 'insufficient_stock' END AS reason,
               CAST(w.available AS INTEGER) AS available,
               CASE WHEN abs(c.total) <= 99999999.99 THEN CAST(c.total AS DECIMAL(10,2)) END AS total_price,
               CAST(w.stock_after AS INTEGER) AS stock_after
        FROM checked c LEFT JOIN walk w ON w.seq = c.seq
    )
    SELECT seq, part_id, quantity, unit_price, sale_date, accepted, reason, available,
           CASE WHEN accepted THEN (SELECT max(sale_id) FROM shop_sales)
                + row_number() OVER (PARTITION BY accepted ORDER BY seq) END AS sale_id,
           total_price, stock_after
    FROM decided
    ORDER BY seq
) GROUP BY 1, 2, 3
UNION ALL
SELECT 'order' AS log, effect AS effect, reason AS reason, count(*) AS requests FROM (
    WITH r AS (
        SELECT *, lower(trim(action)) AS act, lower(trim(status)) AS st FROM order_requests
    ), fd AS (
        SELECT order_id, min(seq) AS first_delete FROM r WHERE act = 'delete' GROUP BY order_id
    ), d AS (
        SELECT r.*, o.quantity_ordered,
               (r.order_id IS NOT NULL AND o.order_id IS NOT NULL AND (fd.first_delete IS NULL OR r.seq <= fd.first_delete)) AS ex
        FROM r LEFT JOIN purchase_orders o ON o.order_id = r.order_id LEFT JOIN fd ON fd.order_id = r.order_id
    ), e AS (
        SELECT *, CASE WHEN NOT ex THEN 'ignored'
                       WHEN act = 'delete' THEN 'deleted'
                       WHEN act = 'update' AND st IN ('pending', 'sent', 'received', 'cancelled') THEN 'updated'
                       ELSE 'rejected' END AS effect
        FROM d
    )
    SELECT seq, order_id, action, effect, CASE WHEN effect = 'rejected' THEN 'invalid' END AS reason,
           CASE WHEN effect = 'updated' THEN st END AS status,
           CAST(CASE WHEN effect = 'updated' AND status = 'received' THEN quantity_ordered ELSE 0 END AS INTEGER) AS restocked
    FROM e
    ORDER BY seq
) GROUP BY 1, 2, 3
UNION ALL
SELECT 'vendor' AS log, effect AS effect, reason AS reason, count(*) AS requests FROM (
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
) GROUP BY 1, 2, 3
UNION ALL
SELECT 'part' AS log, effect AS effect, reason AS reason, count(*) AS requests FROM (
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
) GROUP BY 1, 2, 3
