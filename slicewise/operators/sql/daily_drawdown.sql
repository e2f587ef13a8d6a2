WITH peaks AS (
    SELECT *, max(closing_stock) OVER (PARTITION BY ing_id, strftime(snapshot_date, '%Y-%m')) AS peak_stock
    FROM stock_snapshots
),
w AS (SELECT CAST(max(snapshot_date) - INTERVAL 2 MONTH AS DATE) AS start FROM stock_snapshots)
SELECT snap_id, snapshot_date, ing_id, closing_stock, peak_stock, (peak_stock - closing_stock)::INTEGER AS drawdown
FROM peaks, w
WHERE snapshot_date >= w.start
