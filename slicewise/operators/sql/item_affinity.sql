WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS order_ts
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
baskets AS (SELECT DISTINCT order_id, item_id FROM lines),
singles AS (SELECT item_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS orders_both
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.item_id < y.item_id
    GROUP BY 1, 2
)
SELECT item_a, item_b, a.n AS orders_a, b.n AS orders_b, orders_both,
       orders_both / t.n AS support, orders_both / a.n AS confidence_ab, orders_both / b.n AS confidence_ba,
       orders_both::DOUBLE * t.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN singles a ON a.item_id = item_a JOIN singles b ON b.item_id = item_b,
     (SELECT count(DISTINCT order_id) AS n FROM baskets) t
