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
b AS (
    SELECT p.transaction_id, p.ing_id, p.supplier_id, p.transaction_date AS order_date,
           (SELECT max(r.transaction_date) FROM typed r
            WHERE r.move_type = 'PURCHASE_RECEIPT' AND r.ing_id = p.ing_id AND r.transaction_date < p.transaction_date) AS last_receipt_date
    FROM pos p
)
SELECT *, datediff('day', last_receipt_date, order_date)::INTEGER AS days_since_receipt FROM b WHERE last_receipt_date IS NOT NULL
