WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
yearly AS (
    SELECT r.ing_id, year(l.order_date) AS year, sum(l.quantity * r.quantity_value)::BIGINT AS consumption
    FROM lines l JOIN menu_items m USING (item_id) JOIN recipe_lines r ON r.sku = m.sku
    GROUP BY 1, 2
),
latest AS (SELECT max(year) AS y FROM yearly),
g AS (
    SELECT *, lag(consumption) OVER (PARTITION BY ing_id ORDER BY year) AS prev FROM yearly
),
gr AS (
    SELECT *, CASE WHEN prev = 0 THEN NULL
                   ELSE ((sign(consumption - prev) * sign(prev)
                          * ((2 * abs(consumption - prev)::HUGEINT * 10000 + abs(prev)) // (2 * abs(prev))))::DECIMAL(38,0) * 0.0001) END AS growth_y
    FROM g
),
best AS (SELECT *, max(growth_y) OVER (PARTITION BY ing_id)::DECIMAL(12,4) AS growth FROM gr)
SELECT year::INTEGER AS year, ing_id, consumption, growth,
       round(consumption * (1 + growth), 0)::BIGINT AS predicted,
       (round(consumption * (1 + growth), 0) - consumption)::BIGINT AS buffer
FROM best, latest WHERE year = latest.y
