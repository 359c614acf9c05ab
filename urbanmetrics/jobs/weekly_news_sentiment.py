"""Weekly news scoring: ``python -m urbanmetrics.jobs.weekly_news_sentiment <as_of>``.

Scores the week's landed headlines, exports them as JSON Lines and writes the
merged news store as a new version.
"""

from __future__ import annotations

import sys

from urbanmetrics.jobs import locations, session
from urbanmetrics.plans.news import weekly_news_sentiment


def main(argv: list[str]) -> None:
    if len(argv) != 1:
        raise SystemExit("usage: weekly_news_sentiment <as_of yyyy-MM-dd>")
    spark = session()
    tables, out = locations(spark)
    scored = weekly_news_sentiment(spark, tables, argv[0], out=out)
    print(f"scored {scored.count()} headlines for the week before {argv[0]}")


if __name__ == "__main__":
    main(sys.argv[1:])
