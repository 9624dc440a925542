SELECT message_id, received_at,
       CASE WHEN payload IS NULL THEN 'not_a_json_object'
            WHEN patient_id IS NULL THEN 'no_patient_id'
            ELSE 'bad_timestamp' END AS reason,
       body
FROM decoded_messages
WHERE patient_id IS NULL OR reading_time IS NULL
