WITH agg AS (
    SELECT strftime(snapshot_date, '%Y-%m') AS month, ing_id, count(closing_stock)::HUGEINT AS n,
           sum(closing_stock)::HUGEINT AS s, sum(closing_stock::HUGEINT * closing_stock) AS ss
    FROM stock_snapshots GROUP BY 1, 2
),
v AS (
    SELECT *, sqrt((n * ss - s * s)::DOUBLE) AS spread,
           CASE WHEN s = 0 THEN NULL ELSE round(sqrt((n * ss - s * s)::DOUBLE) / s::DOUBLE, 2) END AS volatility_index
    FROM agg WHERE n > 0
)
SELECT month, ing_id,
       (sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)))::DOUBLE / 100 AS avg_stock,
       round(spread / n::DOUBLE, 2) AS std_stock,
       volatility_index,
       CASE WHEN volatility_index < 0 OR volatility_index > 0.50 THEN 'RED'
            WHEN volatility_index >= 0.20 AND volatility_index <= 0.50 THEN 'YELLOW'
            ELSE 'GREEN' END AS tier
FROM v
