-- Orders and parts whose received units differ from those that should have arrived.
WITH o AS (
    SELECT order_id, upper(trim(part_id)) AS part_id, sum(CASE WHEN status = 'received' THEN quantity_ordered ELSE 0 END) AS expected
    FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY ALL
), r AS (
    SELECT order_id, upper(trim(part_id)) AS part_id, sum(quantity) AS received, count(*) AS receipts FROM order_receipts GROUP BY ALL
), both_sides AS (
    SELECT coalesce(o.order_id, r.order_id) AS order_id, coalesce(o.part_id, r.part_id) AS part_id,
           coalesce(expected, 0) AS expected, coalesce(received, 0) AS received, coalesce(receipts, 0) AS receipts
    FROM o FULL JOIN r ON o.order_id = r.order_id AND o.part_id IS NOT DISTINCT FROM r.part_id
)
SELECT order_id, part_id, (SELECT min(status) FROM purchase_orders p WHERE p.order_id = b.order_id) AS status,
       CAST(expected AS BIGINT) AS expected_units, CAST(received AS BIGINT) AS received_units, receipts,
       CAST(received - expected AS BIGINT) AS difference
FROM both_sides b WHERE expected <> received
