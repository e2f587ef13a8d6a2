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
c AS (
    SELECT y.year, y.ing_id, y.consumption::HUGEINT AS c, i.ing_weight::HUGEINT AS w,
           CAST(i.ing_price * 100 AS HUGEINT) AS cents,
           ((CAST(i.ing_price * 100 AS HUGEINT) * 10000000) // i.ing_weight) AS u9
    FROM yearly y JOIN ingredients i ON i.ing_id = y.ing_id, latest
    WHERE y.year = latest.y AND i.ing_weight > 0
)
SELECT year::INTEGER AS year, ing_id,
       (((2 * u9 * 10000 + 1000000000) // 2000000000)::DECIMAL(38,0) * 0.0001)::DECIMAL(20,4) AS unit_cost,
       c::BIGINT AS consumption,
       ((sign(c * u9) * ((2 * abs(c * u9) * 10000 + 1000000000) // 2000000000))::DECIMAL(38,0) * 0.0001)::DECIMAL(38,4) AS base_cost,
       ((sign(c * cents) * ((2 * abs(c * cents * 115) * 1000000 + 10000 * w) // (2 * 10000 * w)))::DECIMAL(38,0) * 0.000001)::DECIMAL(38,6) AS inflated_cost,
       ((sign(c * cents * 11500000 - c * u9 * w)
         * ((2 * abs(c * cents * 11500000 - c * u9 * w) * 1000000 + 1000000000 * w) // (2 * 1000000000 * w)))::DECIMAL(38,0) * 0.000001)::DECIMAL(38,6) AS cost_increase
FROM c
ORDER BY cost_increase DESC, ing_id
