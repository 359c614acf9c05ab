-- Brute force: nearest station of every catalog location (ties to the lowest id).
SELECT NMT, arg_min(station_id, (d, station_id)) AS station_id, min(d) AS distance FROM (
  SELECT n.NMT, s.station_id,
         sqrt(pow(-s.longitude::DOUBLE - n.LONGITUD, 2) + pow(s.latitude::DOUBLE - n.LATITUD, 2)) AS d
  FROM noise_stations n, dim_station s
) GROUP BY NMT
