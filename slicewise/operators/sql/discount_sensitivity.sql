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
           (l.quantity * m.item_price * 1.70)::DECIMAL(38,4) AS revenue,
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
day_wages AS (SELECT date AS order_date, sum(wages)::DECIMAL(30,2) AS day_wages FROM daily GROUP BY 1),
paid_lines AS (SELECT e.*, w.day_wages FROM econ e JOIN day_wages w ON w.order_date = e.order_date),
day_rev AS (SELECT order_date, sum(revenue)::DECIMAL(38,4) AS day_rev FROM paid_lines GROUP BY 1),
l AS (
    SELECT p.*, CAST(p.revenue * p.day_wages * 1000000 AS HUGEINT) AS n, CAST(d.day_rev * 1000000 AS HUGEINT) AS d
    FROM paid_lines p JOIN day_rev d ON d.order_date = p.order_date
),
l2 AS (
    SELECT *, CASE WHEN d = 0 THEN NULL
                   ELSE (sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.01 END AS labour
    FROM l
),
agg AS (
    SELECT item_id, sum(revenue)::DECIMAL(38,4) AS rv, sum(revenue - cost - labour)::DECIMAL(38,4) AS pr,
           sum(revenue * 0.90)::DECIMAL(38,6) AS drv, sum(revenue * 0.90 - cost - labour)::DECIMAL(38,6) AS dpr
    FROM l2 GROUP BY 1
),
c AS (SELECT a.*, m.item_name, CAST((dpr - pr) * 100 * 1000000 AS HUGEINT) AS cn, CAST(pr * 1000000 AS HUGEINT) AS cd
      FROM agg a JOIN menu_items m ON m.item_id = a.item_id)
SELECT item_id, item_name, round(rv, 2)::DECIMAL(38,2) AS baseline_revenue, round(pr, 2)::DECIMAL(38,2) AS baseline_profit,
       round(drv, 2)::DECIMAL(38,2) AS discounted_revenue, round(dpr, 2)::DECIMAL(38,2) AS discounted_profit,
       CASE WHEN cd = 0 THEN NULL ELSE (sign(cn) * sign(cd) * ((2 * abs(cn) * 10 + abs(cd)) // (2 * abs(cd))))::DOUBLE / 10 END AS change_pct
FROM c ORDER BY baseline_profit DESC, item_id
