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
agg AS (
    SELECT item_id, sum(revenue)::DECIMAL(38,4) AS revenue, sum(cost)::DECIMAL(38,2) AS cost FROM econ GROUP BY item_id
),
p AS (SELECT *, (revenue - cost)::DECIMAL(38,4) AS profit,
             CAST((revenue - cost) * 10000 AS HUGEINT) AS n, CAST(revenue * 10000 AS HUGEINT) AS d FROM agg)
SELECT item_id, revenue, cost, profit,
       CASE WHEN d = 0 THEN NULL ELSE (sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))))::DOUBLE / 100 END AS margin
FROM p
