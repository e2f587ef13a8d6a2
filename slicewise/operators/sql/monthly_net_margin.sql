WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
sku_cost AS (
    SELECT r.sku, sum(((CAST(i.ing_price * 100 AS HUGEINT) * 10000000) // i.ing_weight) * r.quantity_value) AS b
    FROM recipe_lines r JOIN ingredients i ON i.ing_id = r.ing_id
    WHERE i.ing_weight > 0
    GROUP BY r.sku
),
econ AS (
    SELECT l.order_date, l.order_id, l.item_id, l.quantity,
           (l.quantity * m.item_price * 1)::DECIMAL(38,4) AS revenue,
           ((sign(c.b * l.quantity) * ((2 * abs(c.b * l.quantity) * 100 + 1000000000) // 2000000000))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS cost
    FROM lines l JOIN menu_items m USING (item_id) JOIN sku_cost c ON c.sku = m.sku
),
payroll AS (
    SELECT r.row_id, r.date, r.shift_id, r.staff_id, f.first_name, f.last_name, s.start_time, s.end_time, f.hourly_rate,
           (CASE WHEN s.start_time < s.end_time THEN s.end_time - s.start_time
                 WHEN s.end_time = 0 THEN 86400 - s.start_time ELSE 0 END) // 60 AS minutes
    FROM rota r JOIN shifts s ON s.shift_id = r.shift_id JOIN staff f ON f.staff_id = r.staff_id
),
paid AS (
    SELECT *, ((minutes // 15 + CASE WHEN minutes % 15 > 10 THEN 1 ELSE 0 END) * 0.25)::DECIMAL(10,2) AS total_hours
    FROM payroll
),
daily AS (
    SELECT row_id, date, shift_id, staff_id, first_name, last_name, start_time, end_time, hourly_rate,
           minutes::INTEGER AS minutes, total_hours, round(total_hours * hourly_rate, 2)::DECIMAL(20,2) AS wages
    FROM paid
),
sales AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue)::DECIMAL(38,4) AS rev, sum(cost)::DECIMAL(38,2) AS cst
    FROM econ GROUP BY 1
),
wages AS (SELECT strftime(date, '%Y-%m') AS month, sum(wages)::DECIMAL(38,2) AS wg FROM daily GROUP BY 1),
j AS (
    SELECT s.month, s.rev, s.cst, w.wg, (s.rev - s.cst - w.wg)::DECIMAL(38,4) AS net_u,
           CAST((s.rev - s.cst - w.wg) * 10000 AS HUGEINT) AS n, CAST(s.rev * 10000 AS HUGEINT) AS d
    FROM sales s JOIN wages w ON w.month = s.month
),
monthly AS (
    SELECT month, round(rev, 0)::BIGINT AS revenue, round(cst, 0)::BIGINT AS cost, round(wg, 0)::BIGINT AS wages,
           round(net_u, 0)::BIGINT AS net,
           CASE WHEN d = 0 THEN NULL ELSE (sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))))::DOUBLE / 10000 END AS margin
    FROM j
)
SELECT * FROM monthly
