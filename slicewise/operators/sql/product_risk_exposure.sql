WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
items AS (
    SELECT l.item_id, sum(l.quantity * m.item_price * 1.70)::DECIMAL(38,4) AS revenue
    FROM lines l JOIN menu_items m USING (item_id)
    GROUP BY l.item_id
),
shares AS (
    SELECT item_id, revenue,
           CAST(revenue * 10000 AS HUGEINT)::DOUBLE / CAST(sum(revenue) OVER () * 10000 AS HUGEINT)::DOUBLE AS share
    FROM items
)
SELECT item_id, revenue, share, (share * 100.0) * (share * 100.0) AS risk_component FROM shares
