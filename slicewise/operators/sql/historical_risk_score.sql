WITH yr AS (SELECT year(max(snapshot_date)) AS y FROM stock_snapshots),
rows_ AS (
    SELECT s.* FROM stock_snapshots s, yr WHERE year(s.snapshot_date) = yr.y
),
burn AS (
    SELECT *,
           (((2 * sum(consumed_packages::HUGEINT) OVER (PARTITION BY ing_id) * 100 + 365) // (2 * 365))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS burn,
           lag(closing_stock, 1, 999999) OVER (PARTITION BY ing_id ORDER BY snapshot_date) AS previous_closing
    FROM rows_
),
cov AS (
    SELECT *,
           CASE WHEN burn = 0 THEN NULL
                ELSE sign(closing_stock) * ((2 * abs(100 * closing_stock::HUGEINT) + CAST(burn * 100 AS HUGEINT))
                                            // (2 * CAST(burn * 100 AS HUGEINT))) END AS cover
    FROM burn
),
flags AS (
    SELECT snap_id, snapshot_date, ing_id, ing_name, closing_stock, previous_closing::INTEGER AS previous_closing,
           burn::DOUBLE AS burn_rate, cover::BIGINT AS days_of_cover,
           CASE WHEN closing_stock < 0 THEN 'OUT'
                WHEN closing_stock < 2 * burn AND previous_closing > 2 * burn THEN 'URGENT'
                WHEN cover BETWEEN 2 AND 3 THEN 'LOW' END AS risk_flag
    FROM cov
)
SELECT ing_id,
       count(*) FILTER (WHERE risk_flag = 'OUT')::BIGINT AS out_days,
       count(*) FILTER (WHERE risk_flag = 'URGENT')::BIGINT AS urgent_days,
       count(*) FILTER (WHERE risk_flag = 'LOW')::BIGINT AS low_days,
       count(*)::BIGINT AS flagged_days,
       (3 * out_days + 2 * urgent_days + low_days)::BIGINT AS risk_score
FROM flags WHERE risk_flag IS NOT NULL
GROUP BY ing_id
ORDER BY risk_score DESC, ing_id
