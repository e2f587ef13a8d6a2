WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT m.item_cat, round(sum(l.quantity * m.item_price), 0)::BIGINT AS sales
FROM lines l JOIN menu_items m USING (item_id)
GROUP BY m.item_cat
