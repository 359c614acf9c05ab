"""Weekly fact load: ``python -m urbanmetrics.jobs.weekly_fact_load <as_of>``.

Builds and exports the week's fact batch, quarantines invalid rows with their
reasons, keys the valid rows after the largest existing key and appends them.
Add ``--strict`` semantics with ``spark.urbanmetrics.strict=true``: any invalid
row then fails the load before anything is written.
"""

from __future__ import annotations

import sys

from urbanmetrics.jobs import locations, session
from urbanmetrics.plans.warehouse import weekly_fact_load


def main(argv: list[str]) -> None:
    if len(argv) != 1:
        raise SystemExit("usage: weekly_fact_load <as_of yyyy-MM-dd>")
    spark = session()
    tables, out = locations(spark)
    strict = spark.conf.get("spark.urbanmetrics.strict", "false").lower() == "true"
    target = spark.conf.get("spark.urbanmetrics.fact_target", None)
    appended = weekly_fact_load(spark, tables, argv[0], out=out, fact_target=target, strict=strict)
    print(f"appended {appended.count()} facts for the week before {argv[0]}")


if __name__ == "__main__":
    main(sys.argv[1:])
