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
sw AS (
    SELECT *, lag(supplier_id) OVER (PARTITION BY ing_id ORDER BY transaction_date, transaction_id) AS prev FROM pos
)
SELECT ing_id, supplier_id, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE prev IS NULL OR prev <> supplier_id)::BIGINT AS switches
FROM sw, win WHERE transaction_date >= win.start
GROUP BY 1, 2
