WITH m AS (
    SELECT strftime(snapshot_date, '%Y-%m') AS month, ing_id, closing_stock,
           lag(closing_stock) OVER (PARTITION BY ing_id ORDER BY snapshot_date) AS prev
    FROM stock_snapshots
)
SELECT month, ing_id,
       count(*) FILTER (WHERE closing_stock <= 0 AND (prev IS NULL OR prev > 0))::BIGINT AS episodes,
       count(*) FILTER (WHERE closing_stock <= 0)::BIGINT AS days_out
FROM m GROUP BY 1, 2
HAVING episodes > 0 OR days_out > 0
