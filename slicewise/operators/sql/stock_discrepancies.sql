WITH receipts AS (
    SELECT ing_id, transaction_date, change_qty
    FROM (SELECT DISTINCT * FROM stock_moves) WHERE upper(trim(transaction_type)) = 'PURCHASE_RECEIPT'
),
last_of_day AS (
    SELECT ing_id, snapshot_date, arg_max(closing_stock, snap_id) AS closing FROM stock_snapshots GROUP BY 1, 2
),
pairs AS (
    SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(closing) OVER w AS previous_closing
    FROM last_of_day WINDOW w AS (PARTITION BY ing_id ORDER BY snapshot_date)
),
received AS (
    SELECT p.ing_id, p.snapshot_date, coalesce(sum(r.change_qty), 0)::BIGINT AS received
    FROM pairs p LEFT JOIN receipts r
      ON r.ing_id = p.ing_id AND r.transaction_date > p.previous_date AND r.transaction_date <= p.snapshot_date
    GROUP BY 1, 2
)
SELECT s.snap_id, snapshot_date, ing_id, previous_date, previous_closing, received, s.consumed_packages, s.closing_stock,
       (previous_closing + received - s.consumed_packages)::BIGINT AS expected_closing,
       (s.closing_stock - (previous_closing + received - s.consumed_packages))::BIGINT AS unexplained
FROM stock_snapshots s JOIN pairs USING (ing_id, snapshot_date) JOIN received USING (ing_id, snapshot_date)
WHERE previous_date IS NOT NULL AND s.closing_stock <> previous_closing + received - s.consumed_packages
