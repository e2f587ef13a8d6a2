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
from_year AS (SELECT max(year(date)) AS fy FROM daily),
day_item AS (
    SELECT e.order_date, e.item_id, sum(e.revenue)::DECIMAL(38,4) AS rev, sum(e.cost)::DECIMAL(38,2) AS cst
    FROM econ e, from_year WHERE year(e.order_date) >= from_year.fy
    GROUP BY 1, 2
),
w AS (
    SELECT d.*, dw.day_wages, sum(d.rev) OVER (PARTITION BY d.order_date) AS day_rev
    FROM day_item d JOIN day_wages dw ON dw.order_date = d.order_date
),
wt AS (
    SELECT *, CAST(rev * 10000 AS HUGEINT) AS n, CAST(day_rev * 10000 AS HUGEINT) AS dd FROM w
),
abc AS (
    SELECT order_date, item_id, round(rev, 2)::DECIMAL(38,2) AS revenue, round(cst, 0)::BIGINT AS cost,
           (CASE WHEN dd = 0 THEN NULL
                 ELSE (sign(n) * sign(dd) * ((2 * abs(n) * 100 + abs(dd)) // (2 * abs(dd))))::DECIMAL(38,0) * 0.01 END)::DECIMAL(5,2) AS weight,
           round(day_wages, 0) AS wages0
    FROM wt
),
abc2 AS (
    SELECT order_date, item_id, revenue, cost, weight, (weight * wages0)::DECIMAL(38,2) AS labour,
           (revenue - cost - weight * wages0)::DECIMAL(38,2) AS net
    FROM abc
)
SELECT * FROM abc2
