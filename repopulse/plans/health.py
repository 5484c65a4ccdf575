"""The health-score plan: five scored components joined into one 0-100 total per repository.

Components, each one row per repository:

* security    scanner score x 10 of the latest valid report, checks in the JSON
* license     permissiveness score of the repository's license
* popularity  weighted, log-squashed counts and downloads
* community   fundamentals plus code-host, social and Q&A activity
* version     release counts, mean gaps and frequencies

Each component gets population z-scores and a JSON explanation before the join, and is
materialised once (checkpoint) because both its z-score statistics and its rows read it.
The join is driven by the repositories table with left joins on ``repository_id``; the
grouped component tables arrive already hash-partitioned on that key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.functions.scoring import round2
from repopulse.operators import community as C
from repopulse.operators import downloads as D
from repopulse.operators import popularity as P
from repopulse.operators import releases as R
from repopulse.operators.explain import component_json_col, fill_missing_json, nan_json, unpack_json
from repopulse.operators.licenses import repository_licenses
from repopulse.operators.security import security_evidence, security_json_col
from repopulse.operators.stats import with_zscores
from repopulse.session import cut_lineage
from repopulse.sources.tables import Tables

T = TypeVar("T")

COMPONENTS = ("security", "license", "community", "popularity", "version")

LICENSE_COLUMNS = ("license", "copyleft")
POPULARITY_COLUMNS = P.BASE_METRICS + ("total_downloads", "recent_downloads")
COMMUNITY_COLUMNS = ("open_issues_count", "closed_issues_count", "open_pr_count", "closed_pr_count",
                     *C.TWEET_COLUMNS, *C.QUESTION_COLUMNS, "weekly_commits", "contrib_stats", "governance",
                     "fundamental_score", "github_activity", "twitter_activity", "stackoverflow_activity")
VERSION_COLUMNS = ("versions_count", "major_count", "minor_count", "patch_count", "major_meantime",
                   "minor_meantime", "patch_meantime", "minor_freq", "patch_freq")

JSON_SPECS = {
    "license": ("license_score", LICENSE_COLUMNS, ("license_score",)),
    "popularity": ("popularity_score", POPULARITY_COLUMNS, P.POPULARITY_ZSCORE_COLUMNS),
    "community": ("community_score", COMMUNITY_COLUMNS, C.COMMUNITY_ZSCORE_COLUMNS),
    "version": ("versioning_score", VERSION_COLUMNS, R.VERSIONING_ZSCORE_COLUMNS),
}


def json_templates() -> dict[str, str]:
    t = {f"{k}_json": nan_json(*spec) for k, spec in JSON_SPECS.items()}
    t["security_json"] = (
        '{"component_score": {"score":"NaN"}, "subcomponents_score": ['
        + ", ".join('{"column":"%s","actual_value":"NaN"}' % n for n in params.SCORECARD_CHECKS) + "]}")
    return t


def _explained(df: DataFrame, component: str, materialise: bool) -> DataFrame:
    score_col, columns, zscored = JSON_SPECS[component]
    if materialise:
        df = cut_lineage(df)
    z = with_zscores(df, zscored)
    return z.withColumn(f"{component}_json", component_json_col(score_col, columns, zscored))


def in_parallel(builders: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Call each builder from its own driver thread and return their results by name.

    Builders that materialise (checkpoint, write) run their Spark jobs side by side, so
    independent components share the cluster instead of queueing one after another.
    """
    if len(builders) <= 1:
        return {k: fn() for k, fn in builders.items()}
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {k: pool.submit(fn) for k, fn in builders.items()}
        return {k: f.result() for k, f in futures.items()}


def evidence_builders(t: Tables, as_of_date: str = params.DEFAULT_AS_OF_DATE, write_invalid: bool = True,
                      repos: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """One builder per component of its unscored evidence, one row per repository.

    ``repos`` restricts the evidence to a subset of the catalog (a batch); by default it
    covers all repositories.
    """
    repos = t.repositories if repos is None else repos
    packages = t.packages.join(repos.select(F.col("id").alias("repository_id")), "repository_id", "left_semi")

    def popularity() -> DataFrame:
        facts = D.download_facts(packages, t.download_events, t.daily_downloads, t.payloads, t.package_groups,
                                 t.version_downloads, as_of_date)
        return P.popularity_evidence(repos, packages, D.repo_downloads(facts, packages))

    return {
        "security": lambda: security_evidence(t.scorecards, repos, write_invalid=write_invalid),
        "license": lambda: repository_licenses(packages, t.license_scores),
        "popularity": popularity,
        "community": lambda: C.community_evidence(repos, t.repo_files, t.payloads, t.contributor_commits, t.tweets,
                                                  t.questions, as_of_date),
        "version": lambda: R.versioning_table(packages, t.releases),
    }


def component_evidence(t: Tables, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                       write_invalid: bool = True, repos: DataFrame | None = None) -> dict[str, DataFrame]:
    """Unscored evidence of every component, one row per repository, keyed by component name."""
    return in_parallel(evidence_builders(t, as_of_date, write_invalid, repos))


def score_component(name: str, evidence: DataFrame, materialise: bool = True) -> DataFrame:
    """Score, z-score and explain one component over the population in ``evidence``."""
    if name == "security":
        return evidence.select("repository_id", "security_score", security_json_col().alias("security_json"))
    if name == "popularity":
        evidence = P.score_popularity(evidence)
    elif name == "community":
        evidence = C.score_community(evidence)
    return _explained(evidence, name, materialise)


def score_evidence(evidence: dict[str, DataFrame], materialise: bool = True) -> dict[str, DataFrame]:
    """Score, z-score and explain each component over the population given in ``evidence``."""
    return in_parallel({name: (lambda name=name: score_component(name, evidence[name], materialise))
                        for name in COMPONENTS})


def scored_components(t: Tables, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                      materialise: bool = True) -> dict[str, DataFrame]:
    """Each component scored, z-scored and explained, keyed by component name; components run concurrently."""
    builders = evidence_builders(t, as_of_date, write_invalid=False)
    return in_parallel({name: (lambda name=name: score_component(name, builders[name](), materialise))
                        for name in COMPONENTS})


SCORE_COLUMNS = {"security": "security_score", "license": "license_score", "community": "community_score",
                 "popularity": "popularity_score", "version": "versioning_score"}


def joined_components(repos: DataFrame, comps: dict[str, DataFrame]) -> DataFrame:
    df = repos.select(F.col("id").alias("repository_id"), F.col("full_name").alias("project_name"))
    for name in COMPONENTS:
        df = df.join(comps[name].select("repository_id", F.col(SCORE_COLUMNS[name]).alias(name), f"{name}_json"),
                     "repository_id", "left")
    return df


def with_total(df: DataFrame) -> DataFrame:
    """``raw_total`` = 0.2 * sum of components (missing as 0); ``health_score`` = its rounding, halves to even."""
    total = None
    for name in COMPONENTS:
        term = F.coalesce(F.col(name), F.lit(0.0))
        total = term if total is None else total + term
    raw = F.lit(0.2) * total
    return df.withColumns({"raw_total": raw, "health_score": F.rint(raw).cast("int")})


def score_table_from(joined: DataFrame, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """The fourteen published columns, NaN templates standing in for absent components."""
    ts = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    df = fill_missing_json(with_total(joined), json_templates())
    return df.select("repository_id", "project_name", "health_score",
                     F.lit(ts).alias("datetime_score_last_calculated"), *COMPONENTS,
                     *[f"{c}_json" for c in COMPONENTS])


def build_scores(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF,
                 materialise: bool = True) -> DataFrame:
    t = Tables(spark, base_dir)
    comps = scored_components(t, as_of[:10], materialise)
    return score_table_from(joined_components(t.repositories, comps), as_of)


def band_col(z: str = "total_zscore"):
    return (F.when(F.col(z).isNull(), F.lit(None).cast("string")).when(F.col(z) <= -0.5, "low")
            .when(F.col(z) < 0.5, "mid").otherwise("high"))


def unrounded_zscore(df: DataFrame, column: str, name: str) -> DataFrame:
    x = F.col(column).cast("double")
    mean, sd = df.select(F.avg(x)).scalar(), df.select(F.stddev_pop(x)).scalar()
    return df.withColumn(name, F.when(sd != 0, (x - mean) / sd))


# ---------------------------------------------------------------- jobs over stored tables

def score_table(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """The published result table (fourteen columns)."""
    return build_scores(spark, base_dir, as_of)


def overall_score(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """Per repository the five component scores and the 0-100 integer total."""
    t = Tables(spark, base_dir)
    joined = with_total(joined_components(t.repositories, scored_components(t, as_of[:10])))
    return joined.select("repository_id", "project_name", *COMPONENTS, "raw_total", "health_score")


def score_band(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """low / mid / high by the standard score of each repository's unrounded total."""
    t = Tables(spark, base_dir)
    joined = cut_lineage(with_total(joined_components(t.repositories, scored_components(t, as_of[:10])))
                         .select("repository_id", "raw_total", "health_score"))
    z = unrounded_zscore(joined, "raw_total", "total_zscore")
    return z.select("repository_id", "health_score", "total_zscore", band_col().alias("band"))


def component_json(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """Per repository and component, the JSON explanation (components a repository has)."""
    t = Tables(spark, base_dir)
    comps = scored_components(t, as_of[:10])
    out = None
    for name in ("license", "popularity", "community", "version"):
        part = comps[name].select("repository_id", F.lit(name).alias("component"),
                                  F.col(SCORE_COLUMNS[name]).alias("score"), F.col(f"{name}_json").alias("json"))
        out = part if out is None else out.unionByName(part)
    return out


def missing_json_fill(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """Security and license JSON per repository, NaN templates for repositories lacking one."""
    t = Tables(spark, base_dir)
    sec = security_evidence(t.scorecards, t.repositories, write_invalid=False).select(
        "repository_id", security_json_col().alias("security_json"))
    lic = _explained(repository_licenses(t.packages, t.license_scores), "license", materialise=False)
    df = (t.repositories.select(F.col("id").alias("repository_id"))
          .join(sec, "repository_id", "left").join(lic.select("repository_id", "license_json"), "repository_id", "left"))
    templates = json_templates()
    return fill_missing_json(df, {k: templates[k] for k in ("security_json", "license_json")})


def json_unpack(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """The score table's JSON columns as one row per repository, component and metric."""
    scores = cut_lineage(build_scores(spark, base_dir, as_of))
    return unpack_json(scores, COMPONENTS)


def project_profile(spark: SparkSession, base_dir: str, as_of: str = params.DEFAULT_AS_OF) -> DataFrame:
    """Long dashboard table: component scores with z-scores, every metric, and checks with reasons."""
    scores = cut_lineage(build_scores(spark, base_dir, as_of))
    totals = unrounded_zscore(scores, "health_score", "total_zscore").select(
        "repository_id", F.lit("total").alias("component"), F.lit("health_score").alias("metric"),
        F.col("health_score").cast("string").alias("value_text"), F.col("health_score").cast("double").alias("value"),
        round2("total_zscore").alias("zscore"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("description"))
    return unpack_json(scores, COMPONENTS).unionByName(totals).join(
        scores.select("repository_id", "project_name"), "repository_id")
