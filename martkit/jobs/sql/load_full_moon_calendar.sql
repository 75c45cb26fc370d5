SELECT CAST(full_moon_date AS DATE) AS full_moon_date FROM full_moon_dates
