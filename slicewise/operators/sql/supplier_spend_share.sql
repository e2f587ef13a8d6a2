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
per AS (
    SELECT p.supplier_id, sum(p.change_qty * i.ing_price)::DECIMAL(38,2) AS spend
    FROM pos p JOIN ingredients i ON i.ing_id = p.ing_id GROUP BY 1
),
tot AS (SELECT *, sum(spend) OVER ()::DECIMAL(38,2) AS total_spend FROM per),
c AS (SELECT *, CAST(spend * 100 AS HUGEINT) * 100 AS n, CAST(total_spend * 100 AS HUGEINT) AS d FROM tot)
SELECT supplier_id, spend, total_spend,
       CASE WHEN d = 0 THEN NULL ELSE (sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))))::DOUBLE / 100 END AS share_pct
FROM c ORDER BY spend DESC, supplier_id
