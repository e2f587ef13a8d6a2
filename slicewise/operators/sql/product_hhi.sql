WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
items AS (
    SELECT l.item_id, CAST(sum(l.quantity * m.item_price * 1.70) * 10000 AS HUGEINT) AS u
    FROM lines l JOIN menu_items m USING (item_id)
    GROUP BY l.item_id
),
agg AS (
    SELECT 10000 * sum(u * u) AS num, sum(u) * sum(u) AS den FROM items
)
SELECT CASE WHEN den = 0 THEN NULL ELSE ((2 * num + den) // (2 * den))::BIGINT END AS hhi,
       CASE WHEN num < 1500 * den THEN 'SAFE' WHEN num <= 2500 * den THEN 'MODERATE'
            WHEN den <> 0 THEN 'CRITICAL' END AS band
FROM agg
