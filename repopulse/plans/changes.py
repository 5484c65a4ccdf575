"""What moved the scores between two scoring runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.plans import health
from repopulse.plans.runs import scratch_folder
from repopulse.sources.sinks import write_run_snapshot
from repopulse.sources.tables import Tables

#: When the events of these tables happened.
EVENT_TIMES = {"repositories": "created_at", "releases": "published_at", "download_events": "received_at",
               "daily_downloads": "fetched_at", "tweets": "created_at", "questions": "created_at", "scorecards": "date"}


class TablesUntil(Tables):
    """The evidence tables without events after a moment (UTC).

    Events without a time stay.  Pages, files and contributor lists are stored as last fetched and
    stay too, so that a late fetch does not look like a change of the repository.
    """

    def __init__(self, spark: SparkSession, base_dir: str, moment: str):
        super().__init__(spark, base_dir)
        self.moment = dt.datetime.fromisoformat(moment).replace(tzinfo=dt.timezone.utc)

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name not in EVENT_TIMES:
            return table
        end = self.moment.date().isoformat() if name == "scorecards" else self.moment
        return table.where(F.coalesce(F.col(EVENT_TIMES[name]) <= F.lit(end), F.lit(True)))


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two score tables, each with one row per repository.

    One row per repository of either: ``status`` is rose, fell, unchanged, new or gone, and
    ``change`` the difference of the totals in points, of which ``<component>_change`` is each
    component's part.  ``moved_by`` names the component that moved the total furthest in its
    direction, the first of equal ones; NULL without a change.  A missing score counts as zero.
    """
    def side(scores: DataFrame, name: str) -> DataFrame:
        return scores.select("repository_id", F.struct("project_name", "health_score", *health.COMPONENTS).alias(name))

    both = side(before, "before").join(side(after, "after"), "repository_id", "full_outer")
    points = lambda run, name: 0.2 * F.coalesce(F.col(f"{run}.{name}"), F.lit(0.0))
    parts = {name: points("after", name) - points("before", name) for name in health.COMPONENTS}
    change = F.round(sum(parts.values(), F.lit(0.0)), 2)
    status = (F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone")
              .when(F.col("change") > 0, "rose").when(F.col("change") < 0, "fell").otherwise("unchanged"))
    furthest = F.array_max(F.array(*[
        F.struct((F.signum("change") * F.col(f"{name}_change")).alias("points"), F.lit(-i).alias("place"), F.lit(name).alias("name"))
        for i, name in enumerate(health.COMPONENTS)]))
    both = both.withColumns({"change": change, **{f"{name}_change": F.round(part, 2) for name, part in parts.items()}})
    return both.select(
        "repository_id", F.coalesce("after.project_name", "before.project_name").alias("project_name"), status.alias("status"),
        F.col("before.health_score").alias("score_before"), F.col("after.health_score").alias("score_after"), "change",
        F.when(F.col("change") != 0, furthest["name"]).alias("moved_by"), *[f"{name}_change" for name in health.COMPONENTS])


def score_change_report(spark: SparkSession, base_dir: str, before: str = params.PREVIOUS_AS_OF, after: str = params.DEFAULT_AS_OF,
                        out_root: str | None = None) -> DataFrame:
    """Score all repositories at two moments, store both runs, and report what changed between them."""
    root = out_root or scratch_folder(spark, "score_runs")

    def run(moment: str) -> DataFrame:
        t = TablesUntil(spark, base_dir, moment)
        scores = health.joined_components(t.repositories, health.scored_components(t, moment[:10]))
        return write_run_snapshot(health.score_table_from(scores, moment), root, dt.datetime.fromisoformat(moment).strftime("%Y%m%dT%H%M%S"))

    return score_changes(run(before), run(after))
