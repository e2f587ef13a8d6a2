WITH lines AS (
    SELECT DISTINCT order_id, created_at, item_id, quantity, delivery, cust_id, add_id, shift_id,
           CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
    FROM order_lines
    WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
firsts AS (SELECT cust_id, min(year(order_date) * 12 + month(order_date)) AS c0 FROM lines GROUP BY cust_id),
aged AS (
    SELECT l.cust_id, CAST(round(l.quantity * m.item_price * 100) AS HUGEINT) AS cents,
           (year(l.order_date) * 12 + month(l.order_date)) - f.c0 AS age,
           printf('%04d-%02d', (f.c0 - 1) // 12, (f.c0 - 1) % 12 + 1) AS cohort
    FROM lines l JOIN firsts f USING (cust_id) LEFT JOIN menu_items m USING (item_id)
),
agg AS (
    SELECT cohort, count(DISTINCT cust_id)::BIGINT AS customers,
           coalesce(sum(cents) FILTER (WHERE age BETWEEN 0 AND 0), 0)::HUGEINT AS c_m0,
           coalesce(sum(cents) FILTER (WHERE age BETWEEN 0 AND 12), 0)::HUGEINT AS c_m12,
           coalesce(sum(cents) FILTER (WHERE age BETWEEN 0 AND 24), 0)::HUGEINT AS c_m24
    FROM aged GROUP BY cohort
)
SELECT cohort, customers,
       CAST(c_m0 AS DECIMAL(38,0)) / 100 AS revenue_m0,
       CAST(c_m12 AS DECIMAL(38,0)) / 100 AS revenue_m12,
       CAST(c_m24 AS DECIMAL(38,0)) / 100 AS revenue_m24,
       CAST((2 * c_m0 + customers) // (2 * customers) AS DECIMAL(38,0)) / 100 AS per_customer_m0,
       CAST((2 * c_m12 + customers) // (2 * customers) AS DECIMAL(38,0)) / 100 AS per_customer_m12,
       CAST((2 * c_m24 + customers) // (2 * customers) AS DECIMAL(38,0)) / 100 AS per_customer_m24
FROM agg
