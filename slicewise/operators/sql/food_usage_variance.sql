WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS order_ts
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
expected AS (
    SELECT strftime(order_ts, '%Y-%m') AS month, r.ing_id, sum(l.quantity * r.quantity_value)::BIGINT AS amount
    FROM lines l JOIN menu_items USING (item_id) JOIN recipe_lines r USING (sku) GROUP BY 1, 2
),
used AS (
    SELECT strftime(snapshot_date, '%Y-%m') AS month, ing_id, sum(consumed_packages)::BIGINT AS used
    FROM stock_snapshots GROUP BY 1, 2
),
compared AS (
    SELECT month, ing_id, coalesce(amount, 0) / ing_weight AS expected_packages, coalesce(used, 0) AS used_packages, ing_price
    FROM expected FULL JOIN used USING (month, ing_id) JOIN ingredients USING (ing_id)
    WHERE ing_weight > 0
)
SELECT month, ing_id, expected_packages, used_packages, used_packages - expected_packages AS variance,
       (used_packages - expected_packages) * ing_price::DOUBLE AS variance_cost
FROM compared
