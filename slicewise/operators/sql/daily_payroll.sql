WITH payroll AS (
    SELECT r.row_id, r.date, r.shift_id, r.staff_id, f.first_name, f.last_name, s.start_time, s.end_time, f.hourly_rate,
           (CASE WHEN s.start_time < s.end_time THEN s.end_time - s.start_time
                 WHEN s.end_time = 0 THEN 86400 - s.start_time ELSE 0 END) // 60 AS minutes
    FROM rota r JOIN shifts s ON s.shift_id = r.shift_id JOIN staff f ON f.staff_id = r.staff_id
),
paid AS (
    SELECT *, ((minutes // 15 + CASE WHEN minutes % 15 > 10 THEN 1 ELSE 0 END) * 0.25)::DECIMAL(10,2) AS total_hours
    FROM payroll
),
daily AS (
    SELECT row_id, date, shift_id, staff_id, first_name, last_name, start_time, end_time, hourly_rate,
           minutes::INTEGER AS minutes, total_hours, round(total_hours * hourly_rate, 2)::DECIMAL(20,2) AS wages
    FROM paid
)
SELECT * FROM daily
