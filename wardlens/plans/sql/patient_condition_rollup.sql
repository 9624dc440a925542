SELECT patient_id, count(*) AS total_conditions,
       list_sort(list_distinct(list(condition_description))) AS condition_list
FROM conditions
GROUP BY patient_id
