WITH w AS (
    SELECT max(snapshot_date) AS latest, CAST(date_trunc('month', max(snapshot_date)) - INTERVAL 2 MONTH AS DATE) AS start
    FROM stock_snapshots
)
SELECT strftime(snapshot_date, '%Y-%m') AS month, strftime(snapshot_date, '%B %Y') AS month_label, ing_id,
       max(closing_stock) AS max_closing, min(closing_stock) AS min_closing,
       (max(closing_stock) - min(closing_stock))::INTEGER AS stock_range
FROM stock_snapshots, w
WHERE snapshot_date BETWEEN w.start AND w.latest
GROUP BY 1, 2, 3
