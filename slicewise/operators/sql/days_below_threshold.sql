SELECT strftime(s.snapshot_date, '%Y-%m') AS month, s.ing_id, count(*)::BIGINT AS days_below
FROM stock_snapshots s JOIN stock_levels v ON v.ing_id = s.ing_id
WHERE s.closing_stock <= v.reorder_point_packages
GROUP BY 1, 2
