SELECT order_id, item_id, created_at
FROM order_lines
WHERE created_at IS NULL
   OR NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NULL
