WITH r AS (
  SELECT gender,
         CASE age_code WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
                       WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+' END AS age_label,
         list_extract(['other', 'academic/educator', 'artist', 'clerical/admin', 'college/grad student',
           'customer service', 'doctor/health care', 'executive/managerial', 'farmer', 'homemaker',
           'K-12 student', 'lawyer', 'programmer', 'retired', 'sales/marketing', 'scientist',
           'self-employed', 'technician/engineer', 'tradesman/craftsman', 'unemployed', 'writer'],
           CASE WHEN occupation_code BETWEEN 0 AND 20 THEN occupation_code + 1 END) AS occupation_label
  FROM raters
)
SELECT 'age' AS dimension, age_label AS value, count(*) AS n FROM r WHERE age_label IS NOT NULL GROUP BY age_label
UNION ALL
SELECT 'gender', gender, count(*) FROM r WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'occupation', occupation_label, count(*) FROM r WHERE occupation_label IS NOT NULL GROUP BY occupation_label
