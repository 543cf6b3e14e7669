SELECT DATE '2016-12-31' AS report_date, * FROM {{rating_report_export | report_date=DATE '2016-12-31'}}
UNION ALL
SELECT DATE '2023-12-31', * FROM {{rating_report_export | report_date=DATE '2023-12-31'}}
UNION ALL
SELECT DATE '2024-06-30', * FROM {{rating_report_export | report_date=DATE '2024-06-30'}}
