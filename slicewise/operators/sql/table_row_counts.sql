SELECT 'order_lines' AS table_name, count(*)::BIGINT AS row_count FROM order_lines
UNION ALL
SELECT 'addresses' AS table_name, count(*)::BIGINT AS row_count FROM addresses
UNION ALL
SELECT 'menu_items' AS table_name, count(*)::BIGINT AS row_count FROM menu_items
UNION ALL
SELECT 'ingredients' AS table_name, count(*)::BIGINT AS row_count FROM ingredients
UNION ALL
SELECT 'recipe_lines' AS table_name, count(*)::BIGINT AS row_count FROM recipe_lines
UNION ALL
SELECT 'stock_levels' AS table_name, count(*)::BIGINT AS row_count FROM stock_levels
UNION ALL
SELECT 'shifts' AS table_name, count(*)::BIGINT AS row_count FROM shifts
UNION ALL
SELECT 'staff' AS table_name, count(*)::BIGINT AS row_count FROM staff
UNION ALL
SELECT 'rota' AS table_name, count(*)::BIGINT AS row_count FROM rota
UNION ALL
SELECT 'supplier_contracts' AS table_name, count(*)::BIGINT AS row_count FROM supplier_contracts
UNION ALL
SELECT 'stock_moves' AS table_name, count(*)::BIGINT AS row_count FROM stock_moves
UNION ALL
SELECT 'stock_snapshots' AS table_name, count(*)::BIGINT AS row_count FROM stock_snapshots
ORDER BY row_count DESC, table_name
