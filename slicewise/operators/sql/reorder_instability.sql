WITH moves AS (
    SELECT DISTINCT transaction_id, ing_id, transaction_date, transaction_type, change_qty, supplier_id
    FROM stock_moves
),
typed AS (
    SELECT *, upper(trim(transaction_type)) AS move_type FROM moves
),
pos AS (
    SELECT * FROM typed WHERE move_type = 'PURCHASE_ORDER'
),
win AS (
    SELECT max(transaction_date) AS latest,
           CAST(date_trunc('month', max(transaction_date)) - INTERVAL 1 MONTH AS DATE) AS start
    FROM typed
),
gaps AS (
    SELECT *, datediff('day', lag(transaction_date) OVER (PARTITION BY ing_id ORDER BY transaction_date, transaction_id),
                       transaction_date) AS gap
    FROM pos
),
agg AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, ing_id, count(*)::BIGINT AS orders,
           count(gap)::HUGEINT AS n, sum(gap)::HUGEINT AS s, sum(gap::HUGEINT * gap) AS ss
    FROM gaps, win WHERE transaction_date BETWEEN win.start AND win.latest
    GROUP BY 1, 2
),
scored AS (
    SELECT month, ing_id, orders,
           CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) * 10 + n) // (2 * n)))::DOUBLE / 10 END AS mean_gap,
           CASE WHEN n > 1 AND s <> 0
                THEN round(sqrt((n * ss - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) / (s::DOUBLE / n::DOUBLE), 2) END AS score
    FROM agg
),
ranges AS (
    SELECT strftime(snapshot_date, '%Y-%m') AS month, ing_id, (max(closing_stock) - min(closing_stock))::INTEGER AS stock_range
    FROM stock_snapshots GROUP BY 1, 2
)
SELECT s.month, s.ing_id, s.orders, s.mean_gap, s.score, r.stock_range,
       CASE WHEN s.orders >= 6 AND s.score <= 0.35 AND r.stock_range <= 15 THEN 'CONSOLIDATE'
            WHEN s.orders >= 4 AND s.score <= 0.35 THEN 'INCREASE_SIZE'
            ELSE 'MAINTAIN' END AS action
FROM scored s JOIN ranges r ON r.month = s.month AND r.ing_id = s.ing_id
WHERE s.score IS NOT NULL
