-- uses: tagged_readings
SELECT * FROM tagged_readings WHERE reject_reason IS NOT NULL
