"""Readers over small files written here: missing days, empty arrays, bad headers."""

import datetime as dt
import json
import os
import uuid

import pytest

from urbanmetrics.session import checkpoint_root
from urbanmetrics.sources.feeds import read_daily_csv, read_hourly_csv
from urbanmetrics.sources.news import read_news_week

HEADER = (["MAGNITUD", "ESTACION", "PUNTO_MUESTREO", "ANO", "MES", "DIA"] + [f"H{h:02d}" for h in range(1, 25)]
          + [f"V{h:02d}" for h in range(1, 25)] + ["EXTRA"])


def _folder(spark):
    path = os.path.join(checkpoint_root(spark).replace("file:", ""), "tests", f"src-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(header) + "\n")
        for r in rows:
            fh.write(";".join(r) + "\n")


def _row(station, metric):
    values = {"ESTACION": str(station), "MAGNITUD": str(metric), "PUNTO_MUESTREO": "P", "ANO": "2024", "MES": "5",
              "DIA": "1", "EXTRA": "nota; libre".replace(";", ",")}
    values.update({f"H{h:02d}": ("" if h == 7 else "1.5") for h in range(1, 25)})
    values.update({f"V{h:02d}": "V" for h in range(1, 25)})
    return values


def test_daily_csv_skips_missing_days_and_maps_by_name(spark):
    folder = _folder(spark)
    reordered = list(reversed(HEADER))
    _csv(f"{folder}/air_quality_2024_05_02.csv", HEADER, [[_row(4, 8)[c] for c in HEADER]])
    _csv(f"{folder}/air_quality_2024_05_04.csv", reordered, [[_row(5, 9)[c] for c in reordered]])
    days = [dt.date(2024, 5, d) for d in range(1, 8)]
    rows = sorted(read_daily_csv(spark, folder, "air_quality_", days).collect(), key=lambda r: r.ESTACION)
    assert [(r.ESTACION, r.MAGNITUD, r.landed_on) for r in rows] == [(4, 8, dt.date(2024, 5, 2)),
                                                                      (5, 9, dt.date(2024, 5, 4))]
    assert rows[0].H07 is None and str(rows[0].H01) == "1.50000"
    with pytest.raises(Exception):
        read_daily_csv(spark, folder, "air_quality_", [dt.date(2023, 1, 1)]).collect()


def test_header_missing_a_column_fails(spark):
    folder = _folder(spark)
    short = [c for c in HEADER if c != "H13"]
    _csv(f"{folder}/air_quality_2024_05_02.csv", short, [[_row(4, 8)[c] for c in short]])
    with pytest.raises(ValueError):
        read_hourly_csv(spark, f"{folder}/*.csv")


def test_news_week_with_empty_and_missing_days(spark):
    folder = _folder(spark)
    docs = [{"title": "Título ñ", "link": "l", "description": None, "journal": "EL_MIRADOR"}]
    with open(f"{folder}/noticias_2024_03_05.json", "w", encoding="utf-8") as fh:
        json.dump(docs, fh, ensure_ascii=False)
    with open(f"{folder}/noticias_2024_03_06.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    rows = read_news_week(spark, folder, "2024-03-11").collect()
    assert [(r.title, r.description, r.date) for r in rows] == [("Título ñ", None, dt.date(2024, 3, 5))]
    with pytest.raises(Exception):
        read_news_week(spark, folder, "2024-01-15").collect()


def test_file_without_header_fails(spark):
    folder = _folder(spark)
    with open(f"{folder}/air_quality_2024_05_02.csv", "w", encoding="utf-8") as fh:
        fh.write(";".join(_row(4, 8)[c] for c in HEADER) + "\n")
    with pytest.raises(Exception):
        read_hourly_csv(spark, f"{folder}/*.csv").collect()
