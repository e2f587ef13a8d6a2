WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
agg AS (
    SELECT count(DISTINCT l.order_id)::BIGINT AS total_orders,
           sum(l.quantity * m.item_price)::DECIMAL(38,2) AS total_revenue
    FROM lines l JOIN menu_items m USING (item_id)
)
SELECT total_orders, total_revenue,
       CASE WHEN total_orders = 0 THEN NULL
            ELSE (sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + 100 * total_orders)
                                         // (200 * total_orders)))::BIGINT END AS aov
FROM agg
