-- The station dimension with declared types.
SELECT station_id::BIGINT AS station_id, station_name, district_name, longitude::DECIMAL(9,7) AS longitude,
       latitude::DECIMAL(9,7) AS latitude FROM dim_station
