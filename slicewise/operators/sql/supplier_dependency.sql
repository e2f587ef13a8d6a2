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
    SELECT ing_id, supplier_id, count(*)::BIGINT AS orders, sum(change_qty)::BIGINT AS supplier_volume FROM pos GROUP BY 1, 2
),
tot AS (SELECT *, sum(supplier_volume) OVER (PARTITION BY ing_id)::BIGINT AS total_volume FROM per),
rat AS (
    SELECT *, CASE WHEN total_volume = 0 THEN NULL
                   ELSE ((sign(supplier_volume) * sign(total_volume)
                          * ((2 * abs(supplier_volume::HUGEINT) * 100 + abs(total_volume)) // (2 * abs(total_volume))))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) END AS r
    FROM tot
)
SELECT ing_id, supplier_id, orders, supplier_volume, total_volume, r::DOUBLE AS ratio,
       round(sum(r * r) OVER (PARTITION BY ing_id), 2)::DOUBLE AS hhi
FROM rat
