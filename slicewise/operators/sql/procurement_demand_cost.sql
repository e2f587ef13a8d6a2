WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
agg AS (
    SELECT l.item_id, r.ing_id, r.quantity_value, i.ing_weight, i.ing_price,
           sum(l.quantity * r.quantity_value)::BIGINT AS consumed
    FROM lines l JOIN menu_items m USING (item_id) JOIN recipe_lines r ON r.sku = m.sku
         JOIN ingredients i ON i.ing_id = r.ing_id
    GROUP BY 1, 2, 3, 4, 5
)
SELECT item_id, ing_id, quantity_value, ing_weight, ing_price, consumed,
       CASE WHEN ing_weight = 0 THEN NULL
            ELSE (((2 * CAST(ing_price * 100 AS HUGEINT) * 10000 + 100 * ing_weight) // (200 * ing_weight))::DECIMAL(38,0)
                  * 0.0001)::DECIMAL(16,4) END AS unit_cost,
       CASE WHEN ing_weight = 0 THEN NULL
            ELSE (ceil(consumed / ing_weight)::HUGEINT * ing_price)::DECIMAL(38,2) END AS cost
FROM agg
