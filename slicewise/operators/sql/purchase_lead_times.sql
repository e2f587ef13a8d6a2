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
matched AS (
SELECT p.transaction_id, p.ing_id, p.supplier_id, p.transaction_date AS order_date,
       (SELECT min(r.transaction_date) FROM typed r
        WHERE r.move_type = 'PURCHASE_RECEIPT' AND r.ing_id = p.ing_id AND r.supplier_id = p.supplier_id
          AND (r.transaction_date > p.transaction_date
               OR (r.transaction_date = p.transaction_date AND r.transaction_id > p.transaction_id))) AS receipt_date
FROM pos p
)
SELECT *, datediff('day', order_date, receipt_date)::INTEGER AS lead_time FROM matched
