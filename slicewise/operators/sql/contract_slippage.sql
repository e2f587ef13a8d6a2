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
lead AS (
    SELECT p.transaction_id, p.ing_id, p.supplier_id, p.transaction_date AS order_date,
           datediff('day', p.transaction_date,
                    (SELECT min(r.transaction_date) FROM typed r
                     WHERE r.move_type = 'PURCHASE_RECEIPT' AND r.ing_id = p.ing_id AND r.supplier_id = p.supplier_id
                       AND (r.transaction_date > p.transaction_date
                            OR (r.transaction_date = p.transaction_date AND r.transaction_id > p.transaction_id)))) AS lead_time
    FROM pos p
),
agg AS (
    SELECT supplier_id, ing_id, count(lead_time)::HUGEINT AS n, sum(lead_time)::HUGEINT AS s,
           sum(lead_time::HUGEINT * lead_time) AS ss
    FROM lead GROUP BY 1, 2
),
rel AS (
    SELECT supplier_id, ing_id,
           CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)))::DOUBLE / 100 END AS avg_lead,
           CASE WHEN n > 1 THEN round(sqrt((n * ss - s * s)::DOUBLE / (n * (n - 1))::DOUBLE), 2) END AS std_lead,
           coalesce(CAST(CASE WHEN n > 1 AND s <> 0
                              THEN round(sqrt((n * ss - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) / (s::DOUBLE / n::DOUBLE), 2) END
                         AS DECIMAL(20,2)), 0::DECIMAL(20,2)) AS inst
    FROM agg
)
SELECT c.ing_sup_id, r.supplier_id, r.ing_id, r.avg_lead, r.std_lead, r.inst::DOUBLE AS instability,
       (100 * (1 - r.inst))::DOUBLE AS reliability, c.lead_time AS contract_lead,
       (CAST(r.avg_lead AS DECIMAL(20,2)) - c.lead_time)::DOUBLE AS slippage
FROM rel r JOIN supplier_contracts c ON c.supplier_id = r.supplier_id AND c.ing_id = r.ing_id
