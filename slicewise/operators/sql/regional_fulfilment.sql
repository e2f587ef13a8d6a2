WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT a.latitude, a.longitude, substr(trim(a.delivery_zipcode), 1, 3) AS postal_fsa, a.delivery_city AS city,
       CASE WHEN upper(trim(l.delivery)) = 'Y' THEN 'DELIVERY' ELSE 'PICKUP' END AS fulfilment,
       count(DISTINCT l.order_id)::BIGINT AS orders
FROM lines l JOIN addresses a ON a.add_id = l.add_id
GROUP BY 1, 2, 3, 4, 5
