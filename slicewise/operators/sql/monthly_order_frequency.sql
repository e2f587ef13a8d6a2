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
agg AS (
    SELECT (year(transaction_date) * 100 + month(transaction_date))::INTEGER AS year_month, ing_id, count(*)::BIGINT AS orders
    FROM pos, win WHERE transaction_date BETWEEN win.start AND win.latest
    GROUP BY 1, 2
)
SELECT year_month, ing_id, orders, ((2 * 30 * 10 + orders) // (2 * orders))::DOUBLE / 10 AS cycle_days FROM agg
