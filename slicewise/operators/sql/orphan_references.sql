SELECT 'order_lines' AS child_table, 'item_id' AS child_column, CAST(c.item_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM order_lines c WHERE c.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_items p WHERE p.item_id = c.item_id) GROUP BY c.item_id
UNION ALL
    SELECT 'order_lines' AS child_table, 'add_id' AS child_column, CAST(c.add_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM order_lines c WHERE c.add_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addresses p WHERE p.add_id = c.add_id) GROUP BY c.add_id
UNION ALL
    SELECT 'order_lines' AS child_table, 'shift_id' AS child_column, CAST(c.shift_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM order_lines c WHERE c.shift_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shifts p WHERE p.shift_id = c.shift_id) GROUP BY c.shift_id
UNION ALL
    SELECT 'recipe_lines' AS child_table, 'sku' AS child_column, CAST(c.sku AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM recipe_lines c WHERE c.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_items p WHERE p.sku = c.sku) GROUP BY c.sku
UNION ALL
    SELECT 'recipe_lines' AS child_table, 'ing_id' AS child_column, CAST(c.ing_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM recipe_lines c WHERE c.ing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingredients p WHERE p.ing_id = c.ing_id) GROUP BY c.ing_id
UNION ALL
    SELECT 'rota' AS child_table, 'shift_id' AS child_column, CAST(c.shift_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM rota c WHERE c.shift_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shifts p WHERE p.shift_id = c.shift_id) GROUP BY c.shift_id
UNION ALL
    SELECT 'rota' AS child_table, 'staff_id' AS child_column, CAST(c.staff_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM rota c WHERE c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.staff_id = c.staff_id) GROUP BY c.staff_id
UNION ALL
    SELECT 'stock_levels' AS child_table, 'ing_id' AS child_column, CAST(c.ing_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM stock_levels c WHERE c.ing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingredients p WHERE p.ing_id = c.ing_id) GROUP BY c.ing_id
UNION ALL
    SELECT 'stock_snapshots' AS child_table, 'ing_id' AS child_column, CAST(c.ing_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM stock_snapshots c WHERE c.ing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingredients p WHERE p.ing_id = c.ing_id) GROUP BY c.ing_id
UNION ALL
    SELECT 'stock_moves' AS child_table, 'ing_id' AS child_column, CAST(c.ing_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM stock_moves c WHERE c.ing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingredients p WHERE p.ing_id = c.ing_id) GROUP BY c.ing_id
UNION ALL
    SELECT 'supplier_contracts' AS child_table, 'ing_id' AS child_column, CAST(c.ing_id AS VARCHAR) AS missing_value, count(*)::BIGINT AS rows
    FROM supplier_contracts c WHERE c.ing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingredients p WHERE p.ing_id = c.ing_id) GROUP BY c.ing_id
