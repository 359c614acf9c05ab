-- Noise catalog with the numeric code (prefix dropped, digits only) and the dd/MM/yyyy start day.
SELECT NMT,
       CASE WHEN regexp_full_match(substr(NMT, 4), '[0-9]+') THEN CAST(substr(NMT, 4) AS INTEGER) END AS code,
       NOMBRE AS name, LATITUD AS latitude, LONGITUD AS longitude,
       CASE WHEN regexp_full_match(FECHA_ALTA, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(FECHA_ALTA, '%d/%m/%Y')::DATE END AS start_date
FROM noise_stations
