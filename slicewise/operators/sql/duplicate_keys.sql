SELECT 'order_lines' AS table_name, CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY order_id, item_id HAVING count(*) > 1
UNION ALL
    SELECT 'addresses' AS table_name, CAST(add_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM addresses WHERE add_id IS NOT NULL GROUP BY add_id HAVING count(*) > 1
UNION ALL
    SELECT 'menu_items' AS table_name, CAST(item_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM menu_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
    SELECT 'ingredients' AS table_name, CAST(ing_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM ingredients WHERE ing_id IS NOT NULL GROUP BY ing_id HAVING count(*) > 1
UNION ALL
    SELECT 'recipe_lines' AS table_name, CAST(row_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM recipe_lines WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
UNION ALL
    SELECT 'stock_levels' AS table_name, CAST(inv_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM stock_levels WHERE inv_id IS NOT NULL GROUP BY inv_id HAVING count(*) > 1
UNION ALL
    SELECT 'shifts' AS table_name, CAST(shift_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM shifts WHERE shift_id IS NOT NULL GROUP BY shift_id HAVING count(*) > 1
UNION ALL
    SELECT 'staff' AS table_name, CAST(staff_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
UNION ALL
    SELECT 'rota' AS table_name, strftime(date, '%Y-%m-%d') || '|' || CAST(shift_id AS VARCHAR) || '|' || CAST(staff_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM rota WHERE date IS NOT NULL AND shift_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY date, shift_id, staff_id HAVING count(*) > 1
UNION ALL
    SELECT 'supplier_contracts' AS table_name, CAST(ing_sup_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM supplier_contracts WHERE ing_sup_id IS NOT NULL GROUP BY ing_sup_id HAVING count(*) > 1
UNION ALL
    SELECT 'stock_moves' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM stock_moves WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
    SELECT 'stock_snapshots' AS table_name, strftime(snapshot_date, '%Y-%m-%d') || '|' || CAST(ing_id AS VARCHAR) AS key_value, count(*)::BIGINT AS copies FROM stock_snapshots WHERE snapshot_date IS NOT NULL AND ing_id IS NOT NULL GROUP BY snapshot_date, ing_id HAVING count(*) > 1
