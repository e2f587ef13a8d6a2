WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
monthly AS (
    SELECT strftime(l.order_date, '%Y-%m') AS month,
           sum(l.quantity * m.item_price * 1.70)::DECIMAL(38,4) AS s,
           count(DISTINCT l.order_id)::BIGINT AS orders
    FROM lines l JOIN menu_items m USING (item_id)
    GROUP BY 1
),
prev AS (
    SELECT *, lag(s) OVER (ORDER BY month) AS ps, lag(orders) OVER (ORDER BY month) AS po FROM monthly
),
frac AS (
    SELECT month, s, orders, ps,
           50 * CAST(ps * 10000 AS HUGEINT) * po
             + 40 * (CAST(s * 10000 AS HUGEINT) - CAST(ps * 10000 AS HUGEINT)) * po
             + 60 * (orders - po) * CAST(ps * 10000 AS HUGEINT) AS num,
           CAST(ps * 10000 AS HUGEINT) * po AS den
    FROM prev
)
SELECT month, round(s, 2)::DECIMAL(38,2) AS sales, orders,
       CASE WHEN den > 0 THEN (sign(num) * ((2 * abs(num) * 10 + den) // (2 * den)))::DOUBLE / 10 END AS score,
       CASE WHEN den > 0 AND num >= 65 * den THEN 'A'
            WHEN den > 0 AND num >= 45 * den AND 10 * num <= 649 * den THEN 'B'
            ELSE 'F' END AS grade
FROM frac
WHERE ps IS NOT NULL
