WITH paid AS (
    SELECT r.date, r.shift_id, r.staff_id, s.day_of_week, f.max_hours_per_week,
           (CASE WHEN start_time < end_time THEN end_time - start_time WHEN end_time = 0 THEN 86400 - start_time ELSE 0 END) // 60 AS minutes
    FROM rota r JOIN shifts s USING (shift_id) JOIN staff f USING (staff_id)
),
entries AS (
    SELECT date, shift_id, staff_id, day_of_week, max_hours_per_week, count(*) AS copies,
           (minutes // 15 + CASE WHEN minutes % 15 > 10 THEN 1 ELSE 0 END) * 0.25 AS hours
    FROM paid GROUP BY ALL
)
SELECT 'REPEATED' AS rule, date, shift_id, staff_id, (hours * (copies - 1))::DECIMAL(20,2) AS hours FROM entries WHERE copies > 1
UNION ALL
SELECT 'WRONG_DAY', date, shift_id, staff_id, hours::DECIMAL(20,2) FROM entries WHERE upper(trim(day_of_week)) <> upper(dayname(date))
UNION ALL
SELECT 'OVER_HOURS', date_trunc('week', date)::DATE, NULL, staff_id, (sum(hours) - max_hours_per_week)::DECIMAL(20,2)
FROM entries GROUP BY date_trunc('week', date), staff_id, max_hours_per_week HAVING sum(hours) > max_hours_per_week
