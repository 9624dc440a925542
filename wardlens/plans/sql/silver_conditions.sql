SELECT * REPLACE (
           CASE WHEN date_diagnosed ~ '\d{4}-\d\d-\d\d' THEN try_cast(date_diagnosed AS DATE) END
               AS date_diagnosed),
       CASE WHEN condition_code LIKE 'E11%' THEN 'Diabetes'
            WHEN condition_code LIKE 'I50%' THEN 'Heart Failure'
            WHEN condition_code LIKE 'J44%' THEN 'COPD'
            WHEN condition_code LIKE 'E78%' THEN 'Hyperlipidemia'
            WHEN condition_code LIKE 'N18%' THEN 'Chronic Kidney Disease'
            WHEN condition_code LIKE 'F32%' THEN 'Depression'
            WHEN condition_code LIKE 'J45%' THEN 'Asthma'
            WHEN condition_code LIKE 'I25%' THEN 'Coronary Artery Disease'
            WHEN condition_code LIKE 'E66%' THEN 'Obesity'
            WHEN condition_code = 'I10' THEN 'Hypertension'
            ELSE 'Other' END AS condition_category
FROM conditions
