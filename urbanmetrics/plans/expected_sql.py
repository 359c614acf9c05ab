"""SQL files beside the jobs that state their exact results (DuckDB dialect, used by tests)."""

from __future__ import annotations

from pathlib import Path

from urbanmetrics.functions.measures import FLAG_COLUMNS, HOUR_COLUMNS

_HERE = Path(__file__).parent


def load_sql(name: str, **params) -> str:
    """Text of ``<name>.sql`` in this folder with ``{param}`` placeholders filled."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    for k, v in params.items():
        text = text.replace("{" + k + "}", str(v))
    return text


def _air_null_counts() -> str:
    cols = (["ESTACION", "MAGNITUD", "PUNTO_MUESTREO", "ANO", "MES", "DIA"] + [f"H{h:02d}" for h in range(1, 25)]
            + [f"V{h:02d}" for h in range(1, 25)] + ["landed_on"])
    return ", ".join(f"count_if({c} IS NULL)::BIGINT AS {c}" for c in cols)


def conformed_sql(air="air_hourly", weather="weather_hourly", noise="noise_daily", payloads="grid_payloads",
                  landing: str | None = None) -> dict[str, str]:
    """SQL of the four conformed feeds over the given relations.

    ``landing`` adds a ``landed_on`` column: ``"per_request"`` conforms each
    gridded request day on its own, ``"latest"`` averages a district's day over
    all given requests and keeps the latest request day.
    """
    hourly_landing = ", landed_on" if landing else ""
    noise_landing = ", published_on AS landed_on" if landing else ""
    ref = ", landed_on" if landing else ""
    group_extra = {"per_request": "requested_on AS landed_on,", "latest": "max(requested_on) AS landed_on,"}.get(
        landing, "")
    return {
        "air": load_sql("conform_hourly_facts", raw=air, feed="air", landing=hourly_landing),
        "weather": load_sql("conform_hourly_facts", raw=weather, feed="weather", landing=hourly_landing),
        "noise": load_sql("noise_facts", noise=noise, landing=noise_landing, landing_ref=ref),
        "grid": load_sql("grid_facts", grid_hours=load_sql("grid_hours", payloads=payloads),
                         group_extra=group_extra, landing_ref=ref),
    }


def union_sql(parts: dict[str, str]) -> str:
    return " UNION ALL ".join(f"({parts[k]})" for k in ("air", "weather", "noise", "grid"))


_REAL_NOISE_DAY = ("CASE WHEN mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1))) "
                   "THEN make_date(anio, mes, dia) END")


def week_inputs(start: str, end: str) -> dict[str, str]:
    """The landing-week selections of the four raw tables."""
    window = f"BETWEEN DATE '{start}' AND DATE '{end}'"
    return {
        "air": f"(SELECT * FROM air_hourly WHERE landed_on {window})",
        "weather": f"(SELECT * FROM weather_hourly WHERE landed_on {window})",
        "noise": ("(SELECT NMT, anio, mes, dia, tipo, LAEQ, LAS01, LAS10, LAS50, LAS90, LAS99, "
                  f"max(published_on) AS published_on FROM noise_daily WHERE published_on <= DATE '{end}' "
                  f"AND {_REAL_NOISE_DAY} {window} GROUP BY ALL)"),
        "payloads": f"(SELECT * FROM grid_payloads WHERE requested_on {window})",
    }


def valid_sql(facts: str) -> str:
    """Rows of ``facts`` with no NULL and both keys in their dimensions."""
    return (f"SELECT f.* FROM ({facts}) f WHERE f.measure IS NOT NULL AND f.date IS NOT NULL "
            "AND f.metric_id IN (SELECT metric_id FROM dim_metric) "
            "AND f.station_id IN (SELECT station_id FROM dim_station)")


def rebuilt_sql() -> str:
    """One fact per triple from the whole raw history: latest landing, ties to the larger measure."""
    history = union_sql(conformed_sql(landing="per_request"))
    return (f"SELECT metric_id, station_id, arg_max(measure, (landed_on, measure)) AS measure, date "
            f"FROM ({valid_sql(history)}) GROUP BY metric_id, station_id, date")


def pollution_alerts_sql() -> str:
    """The alerts of all air-quality landings."""
    return load_sql("pollution_alerts", valid=valid_sql(conformed_sql(landing="per_request")["air"]))


def expected_queries() -> dict[str, str]:
    """DuckDB SQL stating the exact result of each query it can express, over tables as views."""
    parts = conformed_sql()
    air, weather, noise, grid = parts["air"], parts["weather"], parts["noise"], parts["grid"]
    union = union_sql(parts)
    latest = load_sql("latest_stored_facts")
    week = week_inputs("2024-03-04", "2024-03-10")
    rebuilt = rebuilt_sql()
    hours = load_sql("hourly_history", **{
        feed: load_sql("feed_hours", raw=f"{feed}_hourly", feed=feed, hours=", ".join(HOUR_COLUMNS),
                       flags=", ".join(FLAG_COLUMNS)) for feed in ("air", "weather")})
    return {
        "conform_air_quality": air,
        "conform_city_weather": weather,
        "conform_noise": noise,
        "conform_gridded_weather": grid,
        "union_conformed_facts": union,
        "check_fact_constraints": load_sql("fact_violations", facts=union),
        "unmapped_codes": load_sql("unmapped_codes"),
        "weekly_air_report": load_sql("weekly_air_report", air_facts=air),
        "flatten_grid_payloads": "SELECT district, requested_on, hour_index, time, snowfall::DOUBLE AS snowfall, "
                                 "snow_depth::DOUBLE AS snow_depth, cloud_cover::DOUBLE AS cloud_cover, "
                                 "soil_temperature_0_to_7cm::DOUBLE AS soil_temperature_0_to_7cm, "
                                 "soil_moisture_0_to_7cm::DOUBLE AS soil_moisture_0_to_7cm, "
                                 "terrestrial_radiation::DOUBLE AS terrestrial_radiation FROM ("
                                 + load_sql("grid_hours", payloads="grid_payloads") + ")",
        "land_gridded_weather": "SELECT district, time, snowfall, snow_depth, cloud_cover, soil_temperature_0_to_7cm, "
                                "soil_moisture_0_to_7cm, terrestrial_radiation, requested_on AS ingest_date FROM ("
                                + load_sql("grid_hours", payloads="grid_payloads") + ")",
        "null_profile": load_sql("air_null_profile", counts=_air_null_counts()),
        "code_value_counts": load_sql("air_metric_code_counts"),
        "hourly_completeness": load_sql("hourly_completeness"),
        "landing_lag_profile": load_sql("landing_lag_profile"),
        "landing_high_water_mark": load_sql("landing_high_water_mark"),
        "read_landing_window": load_sql("air_landing_window"),
        "late_noise_rows": load_sql("late_noise_rows"),
        "peak_noise_levels": load_sql("peak_noise_levels"),
        "label_facts": load_sql("labelled_facts"),
        "colour_facts": load_sql("coloured_facts"),
        "metric_snapshot": load_sql("metric_snapshot"),
        "station_history": load_sql("station_history"),
        "reporting_stations_by_day": load_sql("reporting_stations_by_day"),
        "recent_facts_per_series": load_sql("recent_facts_per_series"),
        "station_monthly_summary": load_sql("station_monthly_summary", latest=latest),
        "red_days_by_station": load_sql("red_days_by_station", latest=latest),
        "duplicate_fact_audit": load_sql("duplicate_fact_audit"),
        "seed_dimensions": load_sql("station_dimension"),
        "nearest_station": load_sql("nearest_station"),
        "land_noise_by_day": load_sql("noise_landed_by_day", mark="2024-01-02", run_date="2024-01-09"),
        "land_air_snapshot": load_sql("hourly_snapshot", raw="air_hourly"),
        "land_city_weather_snapshot": load_sql("hourly_snapshot", raw="weather_hourly"),
        "headline_link_dates": load_sql("headline_link_dates"),
        "unseen_news": load_sql("unseen_news"),
        "latest_per_title": load_sql("latest_per_title"),
        "news_for_day": load_sql("news_for_day"),
        "find_news_documents": load_sql("journal_documents"),
        "news_without_fields": "SELECT title, date, sentiment FROM news_store",
        "catch_up_weekly_news": load_sql("weekly_news_runs"),
        "cross_journal_titles": load_sql("cross_journal_titles"),
        "daily_sentiment_by_journal": load_sql("daily_sentiment_by_journal"),
        "fetch_failures": load_sql("fetch_failures"),
        "upsert_news_store": load_sql("upserted_news_store", start="2024-03-04", end="2024-03-10"),
        "read_noise_station_catalog": load_sql("noise_station_catalog"),
        "weekly_fact_batch": union_sql(conformed_sql(week["air"], week["weather"], week["noise"], week["payloads"])),
        "backfill_facts": rebuilt,
        "fact_reconciliation": load_sql("fact_reconciliation", rebuilt=rebuilt, latest=latest),
        "fact_series_staleness": load_sql("fact_series_staleness"),
        "display_scale_calibration": load_sql("display_scale_calibration"),
        "station_gap_report": load_sql("station_gap_report"),
        "missing_landing_days": load_sql("missing_landing_days",
                                         grid_hours=load_sql("grid_hours", payloads="grid_payloads")),
        "late_air_landings": load_sql("late_air_landings"),
        "invalid_hours_impact": load_sql("invalid_hours_impact", hours=", ".join(HOUR_COLUMNS),
                                         flags=", ".join(FLAG_COLUMNS)),
        "district_history": load_sql("district_history", latest=latest),
        "pollution_event_context": load_sql("pollution_event_context", latest=latest),
        "pollution_episodes": load_sql("pollution_episodes", events=load_sql("pollution_event_context", latest=latest)),
        "yearly_noise_indicators": load_sql("yearly_noise_indicators"),
        "hourly_history": hours,
        "pollution_by_wind": load_sql("pollution_by_wind", hours=hours),
        "fill_station_gaps": load_sql("filled_station_days", latest=latest),
        "district_headlines": load_sql("district_headlines"),
        "metric_correlations": load_sql("metric_correlations", latest=latest),
        "grid_coverage_gaps": load_sql("grid_coverage_gaps", grid_hours=load_sql("grid_hours", payloads="grid_payloads")),
    }
