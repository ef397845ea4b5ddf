-- uses: conform_readings
SELECT meter_id, read_timestamp, count(*) AS row_count,
       count(*) - count(DISTINCT (reading_id, consumption_kwh, read_type)) AS exact_copies,
       count(DISTINCT (reading_id, consumption_kwh, read_type)) - 1 AS collisions,
       min(reading_id) AS kept_reading_id, count(DISTINCT feed) = 2 AS in_both_feeds
FROM conform_readings
WHERE meter_id IS NOT NULL AND read_timestamp IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
