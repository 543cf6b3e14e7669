-- The rating scale with each label in the form that is reported.
SELECT *, CASE WHEN regexp_matches(grade_label, '^\p{Nd}') THEN regexp_extract(grade_label, '^\p{Nd}')
               ELSE grade_label END AS grade
FROM rating_scale
