SELECT * FROM (
    SELECT 'order_lines' AS table_name, 'order_id' AS column_name, (count(*) - count(order_id))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'created_at' AS column_name, (count(*) - count(created_at))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'item_id' AS column_name, (count(*) - count(item_id))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'quantity' AS column_name, (count(*) - count(quantity))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'delivery' AS column_name, (count(*) - count(delivery))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'cust_id' AS column_name, (count(*) - count(cust_id))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'add_id' AS column_name, (count(*) - count(add_id))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'order_lines' AS table_name, 'shift_id' AS column_name, (count(*) - count(shift_id))::BIGINT AS null_rows FROM order_lines
UNION ALL
    SELECT 'addresses' AS table_name, 'add_id' AS column_name, (count(*) - count(add_id))::BIGINT AS null_rows FROM addresses
UNION ALL
    SELECT 'addresses' AS table_name, 'delivery_address' AS column_name, (count(*) - count(delivery_address))::BIGINT AS null_rows FROM addresses
UNION ALL
    SELECT 'addresses' AS table_name, 'delivery_city' AS column_name, (count(*) - count(delivery_city))::BIGINT AS null_rows FROM addresses
UNION ALL
    SELECT 'addresses' AS table_name, 'delivery_zipcode' AS column_name, (count(*) - count(delivery_zipcode))::BIGINT AS null_rows FROM addresses
UNION ALL
    SELECT 'addresses' AS table_name, 'latitude' AS column_name, (count(*) - count(latitude))::BIGINT AS null_rows FROM addresses
UNION ALL
    SELECT 'addresses' AS table_name, 'longitude' AS column_name, (count(*) - count(longitude))::BIGINT AS null_rows FROM addresses
UNION ALL
    SELECT 'menu_items' AS table_name, 'item_id' AS column_name, (count(*) - count(item_id))::BIGINT AS null_rows FROM menu_items
UNION ALL
    SELECT 'menu_items' AS table_name, 'sku' AS column_name, (count(*) - count(sku))::BIGINT AS null_rows FROM menu_items
UNION ALL
    SELECT 'menu_items' AS table_name, 'item_name' AS column_name, (count(*) - count(item_name))::BIGINT AS null_rows FROM menu_items
UNION ALL
    SELECT 'menu_items' AS table_name, 'item_cat' AS column_name, (count(*) - count(item_cat))::BIGINT AS null_rows FROM menu_items
UNION ALL
    SELECT 'menu_items' AS table_name, 'item_size' AS column_name, (count(*) - count(item_size))::BIGINT AS null_rows FROM menu_items
UNION ALL
    SELECT 'menu_items' AS table_name, 'item_price' AS column_name, (count(*) - count(item_price))::BIGINT AS null_rows FROM menu_items
UNION ALL
    SELECT 'ingredients' AS table_name, 'ing_id' AS column_name, (count(*) - count(ing_id))::BIGINT AS null_rows FROM ingredients
UNION ALL
    SELECT 'ingredients' AS table_name, 'ing_name' AS column_name, (count(*) - count(ing_name))::BIGINT AS null_rows FROM ingredients
UNION ALL
    SELECT 'ingredients' AS table_name, 'ing_weight' AS column_name, (count(*) - count(ing_weight))::BIGINT AS null_rows FROM ingredients
UNION ALL
    SELECT 'ingredients' AS table_name, 'ing_meas' AS column_name, (count(*) - count(ing_meas))::BIGINT AS null_rows FROM ingredients
UNION ALL
    SELECT 'ingredients' AS table_name, 'ing_price' AS column_name, (count(*) - count(ing_price))::BIGINT AS null_rows FROM ingredients
UNION ALL
    SELECT 'recipe_lines' AS table_name, 'row_id' AS column_name, (count(*) - count(row_id))::BIGINT AS null_rows FROM recipe_lines
UNION ALL
    SELECT 'recipe_lines' AS table_name, 'sku' AS column_name, (count(*) - count(sku))::BIGINT AS null_rows FROM recipe_lines
UNION ALL
    SELECT 'recipe_lines' AS table_name, 'ing_id' AS column_name, (count(*) - count(ing_id))::BIGINT AS null_rows FROM recipe_lines
UNION ALL
    SELECT 'recipe_lines' AS table_name, 'quantity_value' AS column_name, (count(*) - count(quantity_value))::BIGINT AS null_rows FROM recipe_lines
UNION ALL
    SELECT 'recipe_lines' AS table_name, 'quantity_unit' AS column_name, (count(*) - count(quantity_unit))::BIGINT AS null_rows FROM recipe_lines
UNION ALL
    SELECT 'stock_levels' AS table_name, 'inv_id' AS column_name, (count(*) - count(inv_id))::BIGINT AS null_rows FROM stock_levels
UNION ALL
    SELECT 'stock_levels' AS table_name, 'ing_id' AS column_name, (count(*) - count(ing_id))::BIGINT AS null_rows FROM stock_levels
UNION ALL
    SELECT 'stock_levels' AS table_name, 'stock_levels' AS column_name, (count(*) - count(stock_levels))::BIGINT AS null_rows FROM stock_levels
UNION ALL
    SELECT 'stock_levels' AS table_name, 'reorder_point_packages' AS column_name, (count(*) - count(reorder_point_packages))::BIGINT AS null_rows FROM stock_levels
UNION ALL
    SELECT 'shifts' AS table_name, 'shift_id' AS column_name, (count(*) - count(shift_id))::BIGINT AS null_rows FROM shifts
UNION ALL
    SELECT 'shifts' AS table_name, 'day_of_week' AS column_name, (count(*) - count(day_of_week))::BIGINT AS null_rows FROM shifts
UNION ALL
    SELECT 'shifts' AS table_name, 'start_time' AS column_name, (count(*) - count(start_time))::BIGINT AS null_rows FROM shifts
UNION ALL
    SELECT 'shifts' AS table_name, 'end_time' AS column_name, (count(*) - count(end_time))::BIGINT AS null_rows FROM shifts
UNION ALL
    SELECT 'staff' AS table_name, 'staff_id' AS column_name, (count(*) - count(staff_id))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'staff' AS table_name, 'first_name' AS column_name, (count(*) - count(first_name))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'staff' AS table_name, 'last_name' AS column_name, (count(*) - count(last_name))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'staff' AS table_name, 'position' AS column_name, (count(*) - count(position))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'staff' AS table_name, 'hourly_rate' AS column_name, (count(*) - count(hourly_rate))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'staff' AS table_name, 'employment_type' AS column_name, (count(*) - count(employment_type))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'staff' AS table_name, 'max_hours_per_week' AS column_name, (count(*) - count(max_hours_per_week))::BIGINT AS null_rows FROM staff
UNION ALL
    SELECT 'rota' AS table_name, 'row_id' AS column_name, (count(*) - count(row_id))::BIGINT AS null_rows FROM rota
UNION ALL
    SELECT 'rota' AS table_name, 'rota_id' AS column_name, (count(*) - count(rota_id))::BIGINT AS null_rows FROM rota
UNION ALL
    SELECT 'rota' AS table_name, 'date' AS column_name, (count(*) - count(date))::BIGINT AS null_rows FROM rota
UNION ALL
    SELECT 'rota' AS table_name, 'shift_id' AS column_name, (count(*) - count(shift_id))::BIGINT AS null_rows FROM rota
UNION ALL
    SELECT 'rota' AS table_name, 'staff_id' AS column_name, (count(*) - count(staff_id))::BIGINT AS null_rows FROM rota
UNION ALL
    SELECT 'supplier_contracts' AS table_name, 'ing_sup_id' AS column_name, (count(*) - count(ing_sup_id))::BIGINT AS null_rows FROM supplier_contracts
UNION ALL
    SELECT 'supplier_contracts' AS table_name, 'ing_id' AS column_name, (count(*) - count(ing_id))::BIGINT AS null_rows FROM supplier_contracts
UNION ALL
    SELECT 'supplier_contracts' AS table_name, 'ing_name' AS column_name, (count(*) - count(ing_name))::BIGINT AS null_rows FROM supplier_contracts
UNION ALL
    SELECT 'supplier_contracts' AS table_name, 'supplier_id' AS column_name, (count(*) - count(supplier_id))::BIGINT AS null_rows FROM supplier_contracts
UNION ALL
    SELECT 'supplier_contracts' AS table_name, 'lead_time' AS column_name, (count(*) - count(lead_time))::BIGINT AS null_rows FROM supplier_contracts
UNION ALL
    SELECT 'stock_moves' AS table_name, 'transaction_id' AS column_name, (count(*) - count(transaction_id))::BIGINT AS null_rows FROM stock_moves
UNION ALL
    SELECT 'stock_moves' AS table_name, 'ing_id' AS column_name, (count(*) - count(ing_id))::BIGINT AS null_rows FROM stock_moves
UNION ALL
    SELECT 'stock_moves' AS table_name, 'transaction_date' AS column_name, (count(*) - count(transaction_date))::BIGINT AS null_rows FROM stock_moves
UNION ALL
    SELECT 'stock_moves' AS table_name, 'transaction_type' AS column_name, (count(*) - count(transaction_type))::BIGINT AS null_rows FROM stock_moves
UNION ALL
    SELECT 'stock_moves' AS table_name, 'change_qty' AS column_name, (count(*) - count(change_qty))::BIGINT AS null_rows FROM stock_moves
UNION ALL
    SELECT 'stock_moves' AS table_name, 'supplier_id' AS column_name, (count(*) - count(supplier_id))::BIGINT AS null_rows FROM stock_moves
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'snap_id' AS column_name, (count(*) - count(snap_id))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'snapshot_date' AS column_name, (count(*) - count(snapshot_date))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'ing_id' AS column_name, (count(*) - count(ing_id))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'ing_name' AS column_name, (count(*) - count(ing_name))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'opening_stock' AS column_name, (count(*) - count(opening_stock))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'consumed_packages' AS column_name, (count(*) - count(consumed_packages))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'closing_stock' AS column_name, (count(*) - count(closing_stock))::BIGINT AS null_rows FROM stock_snapshots
UNION ALL
    SELECT 'stock_snapshots' AS table_name, 'pending_order' AS column_name, (count(*) - count(pending_order))::BIGINT AS null_rows FROM stock_snapshots
) WHERE null_rows > 0
