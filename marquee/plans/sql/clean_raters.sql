SELECT user_id, gender,
       CAST(CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS TINYINT) AS is_female,
       age_code,
       CASE age_code WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
                     WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+' END AS age_label,
       CAST(CASE age_code WHEN 1 THEN 15 WHEN 18 THEN 21 WHEN 25 THEN 30 WHEN 35 THEN 40
                     WHEN 45 THEN 47 WHEN 50 THEN 53 WHEN 56 THEN 60 END AS TINYINT) AS age_midpoint,
       occupation_code,
       list_extract(['other', 'academic/educator', 'artist', 'clerical/admin', 'college/grad student',
         'customer service', 'doctor/health care', 'executive/managerial', 'farmer', 'homemaker',
         'K-12 student', 'lawyer', 'programmer', 'retired', 'sales/marketing', 'scientist',
         'self-employed', 'technician/engineer', 'tradesman/craftsman', 'unemployed', 'writer'],
         CASE WHEN occupation_code BETWEEN 0 AND 20 THEN occupation_code + 1 END) AS occupation_label,
       CASE WHEN regexp_matches(zip, '^[0-9]{5}') THEN substr(zip, 1, 5) END AS zip5
FROM raters
