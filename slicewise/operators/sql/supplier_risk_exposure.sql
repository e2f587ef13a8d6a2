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
    SELECT supplier_id, sum(change_qty)::BIGINT AS volume FROM pos GROUP BY supplier_id
),
tot AS (SELECT *, sum(volume) OVER () AS total FROM per)
SELECT supplier_id, volume,
       CASE WHEN total = 0 THEN NULL
            ELSE (sign(volume) * sign(total) * ((2 * abs(volume) * 10000 + abs(total)) // (2 * abs(total))))::DOUBLE / 10000 END AS share,
       CASE WHEN total = 0 THEN NULL
            ELSE (volume::DOUBLE * volume::DOUBLE) / (total::DOUBLE * total::DOUBLE) END AS share_squared
FROM tot
