-- Revenue, units and count of the accepted sale requests per sale date.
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
SELECT sale_date, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS transactions
FROM decided WHERE accepted
GROUP BY sale_date
ORDER BY sale_date
