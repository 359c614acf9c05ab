-- Every hour position of every gridded-weather response that has an hourly member.
SELECT district, requested_on, (i - 1)::INT AS hour_index, h.time[i] AS time_text,
       try_strptime(h.time[i], '%Y-%m-%dT%H:%M') AS time,
       h.snowfall[i] AS snowfall, h.snow_depth[i] AS snow_depth, h.cloud_cover[i] AS cloud_cover,
       h.soil_temperature_0_to_7cm[i] AS soil_temperature_0_to_7cm,
       h.soil_moisture_0_to_7cm[i] AS soil_moisture_0_to_7cm,
       h.terrestrial_radiation[i] AS terrestrial_radiation
FROM (
  SELECT district, requested_on,
         from_json(payload, '{"hourly": {"time": ["VARCHAR"], "snowfall": ["DECIMAL(14,5)"], "snow_depth": ["DECIMAL(14,5)"], "cloud_cover": ["DECIMAL(14,5)"], "soil_temperature_0_to_7cm": ["DECIMAL(14,5)"], "soil_moisture_0_to_7cm": ["DECIMAL(14,5)"], "terrestrial_radiation": ["DECIMAL(14,5)"]}}').hourly AS h
  FROM {payloads}
) p, range(1, len(p.h.time) + 1) AS t(i)
WHERE p.h IS NOT NULL AND p.h.time IS NOT NULL
