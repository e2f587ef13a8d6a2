WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
firsts AS (SELECT cust_id, min(year(order_date) * 12 + month(order_date)) AS c0 FROM lines GROUP BY cust_id),
aged AS (
    SELECT l.cust_id, l.quantity, f.c0, (year(l.order_date) * 12 + month(l.order_date)) - f.c0 AS age,
           printf('%04d-%02d', (f.c0 - 1) // 12, (f.c0 - 1) % 12 + 1) AS cohort
    FROM lines l JOIN firsts f USING (cust_id)
),
agg AS (
    SELECT cohort, count(DISTINCT cust_id)::BIGINT AS customers,
           count(DISTINCT cust_id) FILTER (WHERE age = 0)::BIGINT AS active_m0,
           count(DISTINCT cust_id) FILTER (WHERE age = 12)::BIGINT AS active_m12,
           count(DISTINCT cust_id) FILTER (WHERE age = 24)::BIGINT AS active_m24
    FROM aged GROUP BY cohort
)
SELECT cohort, customers, active_m0, active_m12, active_m24,
       ((2 * active_m12 * 100 + customers) // (2 * customers))::BIGINT AS retention_m12,
       ((2 * active_m24 * 100 + customers) // (2 * customers))::BIGINT AS retention_m24
FROM agg
