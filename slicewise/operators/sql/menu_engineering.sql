WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS order_ts
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
sold AS (SELECT item_id, sum(quantity)::BIGINT AS units FROM lines GROUP BY 1),
costs AS (
    SELECT m.item_id, r.ing_id,
           round(sum(((CAST(i.ing_price * 100 AS HUGEINT) * 10000000) // i.ing_weight) * r.quantity_value)::DECIMAL(38,0) / 100000, 0)::DECIMAL(28,0) * 0.0001 AS cost
    FROM menu_items m JOIN recipe_lines r USING (sku) JOIN ingredients i USING (ing_id)
    GROUP BY 1, 2
),
items AS (
    SELECT item_id, item_name, item_cat, coalesce(units, 0) AS units, (item_price - sum(cost))::DECIMAL(38,4) AS unit_margin
    FROM costs JOIN menu_items USING (item_id) LEFT JOIN sold USING (item_id)
    GROUP BY item_id, item_name, item_cat, units, item_price
),
totals AS (
    SELECT *, sum(units) OVER c AS cat_units, count(*) OVER c AS cat_items, sum(units * unit_margin) OVER c AS cat_margin
    FROM items WINDOW c AS (PARTITION BY item_cat)
)
SELECT item_id, item_name, item_cat, units, unit_margin,
       CASE WHEN cat_units = 0 THEN NULL
            WHEN units * cat_items * 10 >= 7 * cat_units THEN CASE WHEN unit_margin * cat_units >= cat_margin THEN 'STAR' ELSE 'PLOWHORSE' END
            WHEN unit_margin * cat_units >= cat_margin THEN 'PUZZLE' ELSE 'DOG' END AS class
FROM totals
