"""Repositories with more stars than their other counts suggest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.tables import Tables

EXPLAINING = ("forks_count", "subscribers_count", "contributions_count")
#: A spread of differences below this is rounding: the fit is perfect.
ROUNDING = 1e-9


def star_excess(repos: DataFrame) -> DataFrame:
    """(id, stargazers_count, expected_stars, excess) of repositories whose four counts are known and not negative.

    Logarithms of the stars are fitted to those of the other counts by least squares; ``excess`` is the
    difference in standard deviations, NULL if the fit is perfect.  Spark computes the means and
    covariances, so only 14 numbers reach the driver.
    """
    counts = ("stargazers_count", *EXPLAINING)
    used = repos.select("id", *counts)
    for c in counts:
        used = used.where(F.col(c) >= 0)
    logs = {c: F.log1p(F.col(c).cast("double")) for c in counts}
    pairs = [(a, b) for i, a in enumerate(counts) for b in counts[i:]]
    totals = used.agg(*[F.avg(log).alias(c) for c, log in logs.items()], *[F.covar_pop(logs[a], logs[b]).alias(f"{a} {b}") for a, b in pairs]).first()
    if totals["stargazers_count"] is None:
        return used.select("id", "stargazers_count", F.lit(0.0).alias("expected_stars"), F.lit(0.0).alias("excess"))
    together = lambda a, b: totals[f"{a} {b}" if (a, b) in pairs else f"{b} {a}"]
    weights = np.linalg.pinv(np.array([[together(a, b) for b in EXPLAINING] for a in EXPLAINING]), rcond=1e-12, hermitian=True) @ np.array(
        [together("stargazers_count", a) for a in EXPLAINING])
    fitted = F.lit(totals["stargazers_count"])
    for c, weight in zip(EXPLAINING, weights.tolist()):
        fitted = fitted + F.lit(weight) * (logs[c] - F.lit(totals[c]))
    difference = logs["stargazers_count"] - fitted
    spread = used.agg(F.stddev_pop(difference)).first()[0]
    return used.select("id", "stargazers_count", F.expm1(fitted).alias("expected_stars"),
                       (difference / F.lit(spread if spread > ROUNDING else None).cast("double")).alias("excess"))


def star_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each repository's stars exceed what its other counts suggest; bought stars raise scores."""
    return star_excess(Tables(spark, base_dir).repositories)
