WITH prev AS (
    SELECT *, lag(closing_stock, 1, 0) OVER (PARTITION BY ing_id ORDER BY snapshot_date) AS previous_closing
    FROM stock_snapshots
),
wk AS (
    SELECT max(snapshot_date) - (dayofweek(max(snapshot_date)))::INTEGER AS week_start FROM stock_snapshots
)
SELECT p.snapshot_date, p.ing_id, i.ing_name, p.closing_stock, p.previous_closing::INTEGER AS previous_closing,
       v.stock_levels, p.pending_order,
       coalesce(p.closing_stock < p.previous_closing AND upper(trim(p.pending_order)) = 'N'
                AND p.closing_stock >= 0.60 * v.stock_levels AND p.closing_stock <= 0.80 * v.stock_levels, false) AS alert
FROM prev p JOIN ingredients i ON i.ing_id = p.ing_id JOIN stock_levels v ON v.ing_id = p.ing_id, wk
WHERE p.snapshot_date - (dayofweek(p.snapshot_date))::INTEGER = wk.week_start
