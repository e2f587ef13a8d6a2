WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
daily AS (
    SELECT order_date, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines
    FROM lines GROUP BY order_date
)
SELECT order_date, orders, lines,
       ((2 * lines * 100 + orders) // (2 * orders))::DOUBLE / 100 AS lines_per_order,
       orders AS order_velocity
FROM daily
