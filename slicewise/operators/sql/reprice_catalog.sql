SELECT item_id, sku, item_name, item_cat, item_size, item_price,
       round(item_price * 1.70, 1)::DECIMAL(12,2) AS new_item_price
FROM menu_items
