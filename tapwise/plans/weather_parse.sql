-- Decimal-comma weather text as doubles; blanks and junk become null.
SELECT obs_date,
  TRY_CAST(nullif(trim(replace(sun_hours, ',', '.')), '') AS DOUBLE) AS sun_hours,
  TRY_CAST(nullif(trim(replace(temperature, ',', '.')), '') AS DOUBLE) AS temperature,
  TRY_CAST(nullif(trim(replace(rain_hours, ',', '.')), '') AS DOUBLE) AS rain_hours
FROM weather
