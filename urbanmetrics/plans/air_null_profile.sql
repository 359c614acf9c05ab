-- NULL count per air-feed column, only columns with at least one NULL.
SELECT column_name, null_rows FROM (
  UNPIVOT (SELECT {counts} FROM air_hourly) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
) WHERE null_rows > 0
