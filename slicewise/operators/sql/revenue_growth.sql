WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
daily AS (
    SELECT l.order_date, sum(l.quantity * m.item_price * 1.70)::DECIMAL(38,4) AS revenue
    FROM lines l JOIN menu_items m USING (item_id)
    GROUP BY l.order_date
),
prev AS (
    SELECT order_date, revenue, lag(revenue) OVER (ORDER BY order_date) AS previous_revenue FROM daily
),
chg AS (
    SELECT *, (revenue - previous_revenue)::DECIMAL(38,4) AS change,
           CAST((revenue - previous_revenue) * 10000 AS HUGEINT) AS n,
           CAST(previous_revenue * 10000 AS HUGEINT) AS d
    FROM prev
)
SELECT order_date, revenue, previous_revenue, change,
       CASE WHEN d = 0 THEN NULL
            ELSE (sign(n) * sign(d) * ((2 * abs(n) * 100000000 + abs(d)) // (2 * abs(d))))::DOUBLE / 100000000 END AS growth
FROM chg
