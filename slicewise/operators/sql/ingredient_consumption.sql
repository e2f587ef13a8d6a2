WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT l.item_id, m.sku, r.ing_id, sum(l.quantity * r.quantity_value)::BIGINT AS consumed
FROM lines l JOIN menu_items m USING (item_id) JOIN recipe_lines r ON r.sku = m.sku
GROUP BY 1, 2, 3
