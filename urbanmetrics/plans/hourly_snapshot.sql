-- Key and hour columns of {raw} with the landing day as ingest_date.
SELECT ESTACION, MAGNITUD, PUNTO_MUESTREO, ANO, MES, DIA, H01, H02, H03, H04, H05, H06, H07, H08, H09, H10, H11, H12,
       H13, H14, H15, H16, H17, H18, H19, H20, H21, H22, H23, H24, landed_on AS ingest_date
FROM {raw}
