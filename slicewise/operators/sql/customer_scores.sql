WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS order_ts
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
customers AS (
    SELECT cust_id, max(order_ts)::DATE AS last_order, count(DISTINCT order_id) AS orders,
           sum(coalesce(quantity * item_price, 0))::DECIMAL(38,2) AS sales
    FROM lines LEFT JOIN menu_items USING (item_id) GROUP BY 1
)
SELECT cust_id, last_order, (max(last_order) OVER () - last_order)::INTEGER AS days_since, orders, sales,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM customers
