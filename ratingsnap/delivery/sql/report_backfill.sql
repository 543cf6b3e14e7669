SELECT month_ends.report_date, report.*
FROM (SELECT last_day(day) AS report_date
      FROM generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH) months(day)) month_ends,
LATERAL {{rating_snapshot | report_date=month_ends.report_date}} report
