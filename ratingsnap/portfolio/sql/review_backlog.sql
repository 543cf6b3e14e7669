SELECT grade,
       CASE WHEN overdue > 365 THEN 'over_365' WHEN overdue > 90 THEN 'up_to_365' WHEN overdue >= 0 THEN 'up_to_90'
            WHEN overdue < 0 THEN 'not_due' ELSE 'no_date' END AS band,
       count(*) AS entities, min(CAST(next_review_at AS DATE)) AS oldest_review
FROM (SELECT *, {{run_day}} - CAST(next_review_at AS DATE) AS overdue FROM latest_scenario)
GROUP BY ALL
