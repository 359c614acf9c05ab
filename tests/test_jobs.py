"""The submit-style weekly jobs, configured through session settings."""

import pytest

from urbanmetrics.jobs import weekly_fact_load, weekly_news_sentiment
from urbanmetrics.session import new_run_folder


@pytest.fixture
def configured(spark, tables_sf001):
    spark.conf.set("spark.urbanmetrics.tables", tables_sf001)
    spark.conf.set("spark.urbanmetrics.output", new_run_folder(spark, "jobs-test"))
    yield spark
    spark.conf.unset("spark.urbanmetrics.tables")
    spark.conf.unset("spark.urbanmetrics.output")


def test_weekly_jobs_take_only_the_run_day(configured, capsys):
    weekly_fact_load.main(["2024-03-11"])
    weekly_news_sentiment.main(["2024-03-11"])
    out = capsys.readouterr().out
    assert "appended" in out and "scored" in out
    with pytest.raises(SystemExit):
        weekly_fact_load.main([])
