-- Accepted sale requests that take their part from above two units to two or fewer.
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
, steps AS (
    SELECT w.seq, w.part_id, w.stock_after, w.accepted,
           coalesce(lag(w.stock_after) OVER (PARTITION BY w.part_id ORDER BY w.rn), c.opening) AS stock_before
    FROM walk w JOIN cand c ON c.seq = w.seq
)
SELECT s.seq, s.part_id, r.received_at, CAST(s.stock_before AS INTEGER) AS stock_before, CAST(s.stock_after AS INTEGER) AS stock_after
FROM steps s JOIN r ON r.seq = s.seq
WHERE s.accepted AND s.stock_before > 2 AND s.stock_after <= 2
ORDER BY s.seq
