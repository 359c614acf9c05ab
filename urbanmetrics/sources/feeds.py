"""Readers for the sensor feeds as published or landed.

All readers scan many daily files in one job (a glob or a folder), take the
file's day from its ``YYYY_MM_DD`` stamp through the ``_metadata`` column, and
type columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from urbanmetrics.functions.dates import stamp_date
from urbanmetrics.functions.measures import FLAG_COLUMNS, HOUR_COLUMNS
from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.session import ensure_spark_checkpoint

HOURLY_TYPES = ([("ESTACION", "int"), ("MAGNITUD", "int"), ("PUNTO_MUESTREO", "string"), ("ANO", "int"),
                 ("MES", "int"), ("DIA", "int")] + [(h, "decimal(14,5)") for h in HOUR_COLUMNS]
                + [(v, "string") for v in FLAG_COLUMNS])

# Published noise header names and the landed names they take.
NOISE_RENAMES = {"Año": "anio", "Mes": "mes", "Dia": "dia", "Tipo": "tipo", "LAeq": "LAEQ", "L1": "LAS01",
                 "L10": "LAS10", "L50": "LAS50", "L90": "LAS90", "L99": "LAS99"}
NOISE_TYPES = [("NMT", "int"), ("anio", "int"), ("mes", "int"), ("dia", "int"), ("tipo", "string")] + [
    (c, "decimal(10,3)") for c in ("LAEQ", "LAS01", "LAS10", "LAS50", "LAS90", "LAS99")]


def _typed(value, typ: str):
    """Empty field -> NULL, otherwise cast (malformed values fail the job).

    A number too large for its decimal type (sensor faults near 10^9) is NULL, too.
    """
    text = F.when(value == "", F.lit(None)).otherwise(value)
    return text.cast("decimal(38,5)").try_cast(typ) if typ.startswith("decimal") else text.cast(typ)


def read_hourly_csv(spark: SparkSession, path: str, sep: str = ";", day_col: str = "landed_on") -> DataFrame:
    """Hour-wide feed files (``;``-separated, header) typed by column name.

    Files may order their columns differently and carry extra columns; each
    file's own header maps its fields.  The day comes from the file name.  A
    file whose header lacks a needed column fails the job.  Fields are plain
    (the feed never quotes).
    """
    lines = (spark.read.text(path).select(F.col("value").alias("_line"),
                                          F.col("_metadata.file_path").alias("_file"),
                                          F.col("_metadata.file_name").alias("_name"))
             .where(F.length("_line") > 0))
    names = [n for n, _ in HOURLY_TYPES]
    fields = F.split(F.regexp_replace("_line", r"\r$", ""), sep)
    # A header names columns: at least three of its fields are known column names.
    known = F.array(*[F.lit(n) for n in names])
    is_header = F.size(F.array_intersect(fields, known)) >= 3
    lines = lines.withColumn("_fields", fields).withColumn("_is_header", is_header)
    # One row for each file, kept so that the checks and the join below don't scan the files again.
    ensure_spark_checkpoint(spark)
    places = F.array(*[F.array_position("_fields", n).cast("int") for n in names])
    headers = lines.where("_is_header").select("_file", places.alias("_places")).checkpoint(eager=True)
    bad = headers.where(F.array_contains("_places", 0))
    if not bad.isEmpty():
        raise ValueError("hour-wide file header lacks a needed column: " + bad.first()["_file"])
    data = lines.where(~F.col("_is_header")).join(bounded_broadcast(headers), "_file", "left")
    # A data line from a file without a header fails the read itself (no extra pass).
    data = data.withColumn("_places", F.when(F.col("_places").isNotNull(), F.col("_places")).otherwise(
        F.raise_error(F.concat(F.lit("hour-wide file without a header line: "), F.col("_file")))))
    cols = [_typed(F.element_at("_fields", F.get("_places", F.lit(i))), t).alias(n) for i, (n, t) in enumerate(HOURLY_TYPES)]
    return data.select(*cols, stamp_date(F.col("_name")).alias(day_col))


def read_daily_csv(spark: SparkSession, root: str, prefix: str, days, sep: str = ";") -> DataFrame:
    """Each day's ``<prefix>yyyy_MM_dd.csv`` of an hour-wide feed in one scan.

    Days without a file are skipped; the scan fails when none of them exists.
    """
    from urbanmetrics.sources.news import daily_file_glob
    return read_hourly_csv(spark, daily_file_glob(root, prefix, days, ".csv"), sep=sep)


def rename_noise_columns(df: DataFrame) -> DataFrame:
    """Published noise header names to landed names; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in NOISE_RENAMES.items() if k in df.columns})


def read_noise_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   day_col: str = "published_on") -> DataFrame:
    """Published noise files: ``;``-separated, Latin-1, decimal commas; renamed to landed names."""
    raw = (spark.read.option("header", True).option("sep", ";").option("encoding", encoding)
           .option("inferSchema", False).csv(path))
    raw = raw.withColumn("_name", F.col("_metadata.file_name"))
    renamed = rename_noise_columns(raw)
    cols = []
    for name, typ in NOISE_TYPES:
        value = F.col(name)
        if typ.startswith("decimal"):
            value = F.regexp_replace(value, ",", ".")
        cols.append(F.when(value.isNull() | (value == ""), F.lit(None)).otherwise(value).cast(typ).alias(name))
    return renamed.select(*cols, stamp_date(F.col("_name")).alias(day_col))


def read_hourly_xml(spark: SparkSession, path: str, row_tag: str = "Dato_Horario",
                    day_col: str = "landed_on") -> DataFrame:
    """Hour-wide feed from its XML publication: one row per ``row_tag`` element.

    Namespaced documents are read with namespace prefixes ignored; an empty
    element is NULL.
    """
    schema = ", ".join(f"{n} string" for n, _ in HOURLY_TYPES)
    raw = (spark.read.format("xml").option("rowTag", row_tag).option("ignoreNamespace", True)
           .schema(schema).load(path))
    cols = [_typed(F.coalesce(F.col(n), F.lit("")), t).alias(n) for n, t in HOURLY_TYPES]
    return raw.select(*cols, stamp_date(F.col("_metadata.file_name")).alias(day_col))


def station_catalog(raw: DataFrame) -> DataFrame:
    """Noise station catalog: numeric code (prefix dropped), name, coordinates, start day.

    ``code`` is NULL unless the rest of ``NMT`` is all digits; ``start_date``
    reads ``FECHA_ALTA`` as ``dd/MM/yyyy`` and is NULL in any other form.
    """
    rest = F.expr("substring(NMT, 4)")
    code = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("int"))
    return raw.select("NMT", code.alias("code"), F.col("NOMBRE").alias("name"),
                      F.col("LATITUD").cast("double").alias("latitude"),
                      F.col("LONGITUD").cast("double").alias("longitude"),
                      F.try_to_date(F.col("FECHA_ALTA"), "dd/MM/yyyy").alias("start_date"))


def read_station_catalog_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The catalog as published (``;``-separated CSV with header)."""
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    return station_catalog(raw.withColumnsRenamed({"FECHA ALTA": "FECHA_ALTA"}))
