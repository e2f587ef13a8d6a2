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
per AS (SELECT supplier_id, sum(change_qty)::HUGEINT AS v FROM pos GROUP BY supplier_id),
agg AS (SELECT 10000 * sum(v * v) AS num, sum(v) * sum(v) AS den FROM per)
SELECT CASE WHEN den IS NULL OR den = 0 THEN NULL
            ELSE (sign(num) * ((2 * abs(num) + den) // (2 * den)))::BIGINT END AS hhi
FROM agg
