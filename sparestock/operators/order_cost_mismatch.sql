-- Purchase orders whose stored total cost differs from unit cost times quantity.
SELECT order_id, part_id, quantity_ordered, unit_cost, total_cost,
       CAST(unit_cost * quantity_ordered AS DECIMAL(22,2)) AS expected_total,
       CAST(total_cost - unit_cost * quantity_ordered AS DECIMAL(23,2)) AS difference
FROM purchase_orders
WHERE unit_cost IS NOT NULL AND total_cost IS NOT NULL AND total_cost <> unit_cost * quantity_ordered
