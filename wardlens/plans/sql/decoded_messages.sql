-- Every bedside message with its JSON object, patient and time, where it has valid ones.
SELECT *,
       CASE WHEN json_type(payload, 'patient_id') = 'VARCHAR' THEN payload ->> 'patient_id' END
           AS patient_id,
       CASE WHEN (payload ->> 'timestamp')
                 ~ '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z'
            THEN try_cast(payload ->> 'timestamp' AS TIMESTAMP) END AS reading_time
FROM (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS payload
    FROM monitor_messages
)
