-- Each reading once for each of the ten sliding five-minute windows that it lies in.
SELECT time_bucket(INTERVAL 30 SECOND, reading_time) - to_seconds(30 * unnest(range(10)))
           AS window_start, *
FROM scored_readings
WHERE reading_time IS NOT NULL
