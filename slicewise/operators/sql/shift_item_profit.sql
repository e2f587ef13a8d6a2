WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS order_ts
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
sku_cost AS (
    SELECT r.sku, sum(((CAST(i.ing_price * 100 AS HUGEINT) * 10000000) // i.ing_weight) * r.quantity_value) AS billionths
    FROM recipe_lines r JOIN ingredients i USING (ing_id) WHERE i.ing_weight > 0 GROUP BY 1
),
economics AS (
    SELECT order_ts::DATE AS date, l.shift_id, l.item_id, l.quantity, l.quantity * m.item_price * 1.70 AS revenue,
           sign(billionths * l.quantity) * ((2 * abs(billionths * l.quantity) * 100 + 1000000000) // 2000000000) / 100 AS cost
    FROM lines l JOIN menu_items m USING (item_id) JOIN sku_cost USING (sku)
),
paid AS (
    SELECT r.date, r.shift_id, f.hourly_rate,
           (CASE WHEN start_time < end_time THEN end_time - start_time WHEN end_time = 0 THEN 86400 - start_time ELSE 0 END) // 60 AS minutes
    FROM rota r JOIN shifts USING (shift_id) JOIN staff f USING (staff_id)
),
wages AS (
    SELECT date, shift_id, sum(round((minutes // 15 + CASE WHEN minutes % 15 > 10 THEN 1 ELSE 0 END) * 0.25 * hourly_rate, 2)) AS wages
    FROM paid GROUP BY 1, 2
),
totals AS (SELECT date, shift_id, sum(revenue) AS total FROM economics GROUP BY 1, 2),
shares AS (
    SELECT shift_id, item_id, quantity, revenue, cost,
           CASE WHEN total = 0 THEN 0 ELSE revenue::DOUBLE * wages::DOUBLE / total::DOUBLE END AS labour
    FROM economics JOIN totals USING (date, shift_id) JOIN wages USING (date, shift_id)
)
SELECT shift_id, item_id, sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue, sum(cost)::DOUBLE AS cost,
       sum(labour) AS labour, sum(revenue)::DOUBLE - sum(cost)::DOUBLE - sum(labour) AS net
FROM shares GROUP BY 1, 2
