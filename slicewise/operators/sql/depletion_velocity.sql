SELECT snap_id, snapshot_date, ing_id, consumed_packages,
       (consumed_packages - lag(consumed_packages, 1, 0) OVER (PARTITION BY ing_id ORDER BY snapshot_date))::INTEGER AS velocity
FROM stock_snapshots
