WITH parts AS (
    SELECT m.item_id, m.sku, m.item_cat, r.ing_id, ((CAST(i.ing_price * 100 AS HUGEINT) * 10000000) // i.ing_weight) * r.quantity_value AS b
    FROM menu_items m JOIN recipe_lines r ON r.sku = m.sku JOIN ingredients i ON i.ing_id = r.ing_id
    WHERE i.ing_weight > 0
)
SELECT item_id, sku, item_cat, ing_id,
       ((sign(sum(b)) * ((2 * abs(sum(b)) * 10000 + 1000000000) // 2000000000))::DECIMAL(38,0) * 0.0001)::DECIMAL(20,4) AS cost
FROM parts
GROUP BY 1, 2, 3, 4
