WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS order_ts
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
orders AS (SELECT order_id, min(order_ts) AS placed FROM lines GROUP BY 1),
duty AS (
    SELECT DISTINCT r.date, r.shift_id, r.staff_id, s.start_time AS a, CASE WHEN s.end_time = 0 THEN 86400 ELSE s.end_time END AS b
    FROM rota r JOIN shifts s USING (shift_id)
),
dates AS (SELECT DISTINCT placed::DATE AS date FROM orders INTERSECT SELECT DISTINCT date FROM duty),
grid AS (SELECT date, isodow(date) AS weekday, h::INTEGER AS hour FROM dates, range(24) t(h)),
counted AS (
    SELECT g.date, g.weekday, g.hour,
           (SELECT count(*) FROM orders o WHERE o.placed::DATE = g.date AND hour(o.placed) = g.hour) AS orders,
           coalesce((SELECT sum(greatest(0, least(b, g.hour * 3600 + 3600) - greatest(a, g.hour * 3600))) FROM duty d WHERE d.date = g.date), 0) AS seconds
    FROM grid g
)
SELECT weekday::INTEGER AS weekday, hour, count(*) AS days, sum(orders)::BIGINT AS orders, sum(seconds) / 3600 AS staff_hours,
       CASE WHEN sum(seconds) > 0 THEN sum(orders) / (sum(seconds) / 3600) END AS orders_per_staff_hour
FROM counted GROUP BY 1, 2 HAVING sum(orders) > 0 OR sum(seconds) > 0
