"""Release-history operators and the versioning component score.

A repository's release history is the releases of all its packages, in order of
``published_at`` (NULL last) and then ``version_id``.  Pre-releases are dropped
unless a repository has nothing else.  Each kept release is classified by the
first of its three number parts (strings, not numbers) that differs from the
previous kept release, and time gaps between releases feed mean-time and
frequency metrics.  Repositories whose major string falls at least three times
between adjacent releases keep parallel major lines; their gaps are measured
per major track instead.

Per-repository facts (has a final release, first date of a number, first release of
a track) are grouped aggregates joined back.  The sequential steps -- the previous
release, the previous major track, the previous event inside a track -- use
``previous_in_group`` month by month, so a repository with a very long history is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import params
from repopulse.functions.ranking import previous_in_group
from repopulse.functions.scoring import MICROS_PER_DAY, normalized, round2
from repopulse.session import cut_lineage
from repopulse.sources.tables import Tables

# Case-sensitive substrings that mark a pre-release number.
PRERELEASE_PATTERN = "rc|dev|nightly"

RELEASE_TYPES = ("MAJOR", "MINOR", "PATCH")


def version_parts(number: Column | str = "number") -> dict[str, Column]:
    """Split a version number into major, minor and patch strings.

    At most three parts; the third keeps any further dots, and a missing part is '0'.
    """
    parts = F.split(F.col(number) if isinstance(number, str) else number, r"\.", 3)
    return {
        "major": F.coalesce(F.get(parts, 0), F.lit("0")),
        "minor": F.coalesce(F.get(parts, 1), F.lit("0")),
        "patch": F.coalesce(F.get(parts, 2), F.lit("0")),
    }


def repository_releases(packages: DataFrame, releases: DataFrame) -> DataFrame:
    """Attach each release to the repository of its package (inner join)."""
    pk = packages.where(F.col("repository_id").isNotNull()).select(
        F.col("id").alias("project_id"), "repository_id")
    return releases.join(pk, "project_id")


def kept_releases(repo_releases: DataFrame) -> DataFrame:
    """Drop pre-releases unless a repository has only pre-releases."""
    pre = F.col("number").rlike(PRERELEASE_PATTERN)
    has_final = (repo_releases.where(~pre).select("repository_id").distinct()
                 .withColumn("_has_final", F.lit(True)))
    return (repo_releases.join(has_final, "repository_id", "left")
            .where(~pre | F.col("_has_final").isNull()).drop("_has_final"))


def classify_releases(kept: DataFrame) -> DataFrame:
    """Add parts, release type, effective date and the gap since the previous release.

    ``effective_at`` is the earliest date of the release's number in its repository;
    ``gap_micros`` is the effective-date difference to the previous kept release,
    NULL for the first release and for a zero gap.
    """
    first_seen = kept.groupBy("repository_id", "number").agg(F.min("published_at").alias("effective_at"))
    df = kept.withColumns(version_parts()).join(first_seen, ["repository_id", "number"])
    df = previous_in_group(df, ["repository_id"], ["published_at", "version_id"], ["major", "minor", "patch", "effective_at"],
                           part=F.trunc("published_at", "month"))
    prev = F.col("prev")
    release_type = (F.when(prev.isNull(), "FIRST")
                    .when(prev["major"] != F.col("major"), "MAJOR")
                    .when(prev["minor"] != F.col("minor"), "MINOR")
                    .when(prev["patch"] != F.col("patch"), "PATCH")
                    .otherwise("FIRST"))
    gap = F.unix_micros("effective_at") - F.unix_micros(prev["effective_at"])
    return df.withColumns({
        "release_type": release_type,
        "prev_major": prev["major"],
        "gap_micros": F.when(gap != 0, gap),
    }).drop("prev")


def micros_to_days(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double") / float(MICROS_PER_DAY)


def detect_parallel(classified: DataFrame) -> DataFrame:
    """Per repository: falls of the major string between adjacent releases; parallel if >= 3."""
    return (classified.groupBy("repository_id")
            .agg(F.count_if(F.col("prev_major") > F.col("major")).alias("falls"),
                 F.count(F.lit(1)).alias("kept_releases"),
                 F.min("published_at").alias("first_published_at"))
            .withColumn("parallel", F.col("falls") >= 3))


def _order_key() -> Column:
    return F.struct(F.col("published_at").isNull().alias("n"), F.col("published_at").alias("p"),
                    F.col("version_id").alias("v"))


def parallel_lags(classified: DataFrame, parallel: DataFrame) -> DataFrame:
    """The sequential steps of parallel repositories, in one ordered pass over three lanes.

    * ``TRACK``: one row per major track, ordered by the major string within the
      repository; ``prev`` is the previous track.
    * ``MINOR``: the minor events of a track; ``prev`` is the previous minor event.
    * ``ANY``: all minor and patch events of a track; ``prev`` is the previous event.

    A release after a track's first is a minor event when its minor string is greater
    than the first release's, else a patch event when its patch string is greater.
    Rows carry ``at`` (track start or effective date) and ``_start`` (the track start).
    """
    par = parallel.where("parallel").select("repository_id")
    rows = classified.join(par, "repository_id", "left_semi")
    firsts = (rows.groupBy("repository_id", "major")
              .agg(F.min_by(F.struct(F.col("version_id").alias("_first_id"), F.col("minor").alias("_first_minor"),
                                     F.col("patch").alias("_first_patch"), F.col("effective_at").alias("_start")),
                            _order_key()).alias("_f"))
              .select("repository_id", "major", "_f.*"))
    df = rows.join(firsts, ["repository_id", "major"])
    later = F.col("version_id") != F.col("_first_id")
    is_minor = later & (F.col("minor") > F.col("_first_minor"))
    is_patch = later & ~is_minor & (F.col("patch") > F.col("_first_patch"))
    events = (df.withColumn("event_type", F.when(is_minor, "MINOR").when(is_patch, "PATCH"))
              .where(F.col("event_type").isNotNull())
              .select("repository_id", "major", F.col("major").alias("_track"), F.lit(None).cast("string").alias("_okey"),
                      "published_at", "version_id", "event_type", F.col("effective_at").alias("at"), "_start"))
    tracks = firsts.select("repository_id", "major", F.lit(None).cast("string").alias("_track"),
                           F.col("major").alias("_okey"), F.lit(None).cast("timestamp").alias("published_at"),
                           F.lit(None).cast("bigint").alias("version_id"), F.lit(None).cast("string").alias("event_type"),
                           F.col("_start").alias("at"), "_start")
    lanes = (tracks.withColumn("_lane", F.lit("TRACK"))
             .unionByName(events.where(F.col("event_type") == "MINOR").withColumn("_lane", F.lit("MINOR")))
             .unionByName(events.withColumn("_lane", F.lit("ANY"))))
    # Tracks are ordered by name and have no date, so those of a repository are one stretch.
    return previous_in_group(lanes, ["repository_id", "_track", "_lane"], ["_okey", "published_at", "version_id"], ["at"],
                             part=F.trunc("published_at", "month"))


def major_track_gaps(lags: DataFrame) -> DataFrame:
    """Gaps between the starts of adjacent major tracks (string order) of parallel repositories."""
    gap = F.unix_micros("at") - F.unix_micros(F.col("prev")["at"])
    return (lags.where((F.col("_lane") == "TRACK") & F.col("prev").isNotNull())
            .select("repository_id", "major", F.col("at").alias("track_start"), F.when(gap != 0, gap).alias("gap_micros")))


def track_event_gaps(lags: DataFrame) -> DataFrame:
    """Minor and patch event gaps inside each major track of parallel repositories.

    A minor event counts from the previous minor event, a patch event from the previous
    event of either kind; the first event of its lane counts from the track start.
    """
    wanted = lags.where(F.when(F.col("event_type") == "MINOR", F.col("_lane") == "MINOR")
                        .otherwise(F.col("_lane") == "ANY"))
    since = F.when(F.col("prev").isNull(), F.col("_start")).otherwise(F.col("prev")["at"])
    gap = F.unix_micros("at") - F.unix_micros(since)
    return wanted.select("repository_id", "major", "version_id", "event_type", F.when(gap != 0, gap).alias("gap_micros"))


def release_count_metrics(classified: DataFrame) -> DataFrame:
    w5, w2, w1 = params.RELEASE_COUNT_WEIGHTS
    counts = classified.groupBy("repository_id").agg(
        F.count_if(F.col("release_type") == "MAJOR").alias("major_count"),
        F.count_if(F.col("release_type") == "MINOR").alias("minor_count"),
        F.count_if(F.col("release_type") == "PATCH").alias("patch_count"))
    weighted = (F.col("major_count") * w5 + F.col("minor_count") * w2 + F.col("patch_count") * w1) / 8.0
    return counts.withColumn("weighted_count", round2(normalized(weighted)))


def meantime_metrics(classified: DataFrame, parallel: DataFrame) -> DataFrame:
    """Mean days between releases per type, and the weighted mean-time score.

    Linear repositories use gaps to the previous release of any type, filed under the
    current release's type; parallel repositories use major-track and in-track gaps.
    A repository with fewer than two kept releases gets 0.0 everywhere.
    """
    linear = (classified.join(parallel.where(~F.col("parallel")).select("repository_id"), "repository_id",
                              "left_semi")
              .where(F.col("release_type").isin(*RELEASE_TYPES))
              .select("repository_id", F.col("release_type").alias("kind"), "gap_micros"))
    lags = parallel_lags(classified, parallel)
    majors = major_track_gaps(lags).select("repository_id", F.lit("MAJOR").alias("kind"),
                                                           "gap_micros")
    in_track = track_event_gaps(lags).select("repository_id", F.col("event_type").alias("kind"),
                                                             "gap_micros")
    gaps = linear.unionByName(majors).unionByName(in_track)
    # Mean as an exact integer sum over a count, so the partitioning cannot move a rounding tie.
    means = gaps.groupBy("repository_id").agg(*[
        round2(F.try_divide(micros_to_days(F.sum(F.when(F.col("kind") == k, F.col("gap_micros")))),
                            F.count(F.when(F.col("kind") == k, F.col("gap_micros"))))).alias(f"{k.lower()}_meantime")
        for k in RELEASE_TYPES])
    out = parallel.select("repository_id", "kept_releases").join(means, "repository_id", "left")
    few = F.col("kept_releases") < 2
    wts = params.RELEASE_MEANTIME_WEIGHTS
    terms = [F.coalesce(F.when(F.col(f"{k.lower()}_meantime") != 0, F.lit(float(wt)) / F.col(f"{k.lower()}_meantime")),
                        F.lit(0.0)) for k, wt in zip(RELEASE_TYPES, wts)]
    weighted = round2(normalized(terms[0] + terms[1] + terms[2]))
    cols = {f"{k.lower()}_meantime": F.when(few, F.lit(0.0)).otherwise(F.col(f"{k.lower()}_meantime"))
            for k in RELEASE_TYPES}
    cols["weighted_meantime"] = F.when(few, F.lit(0.0)).otherwise(weighted)
    return out.withColumns(cols).drop("kept_releases")


def repo_version_summary(packages: DataFrame, releases: DataFrame) -> DataFrame:
    """Greatest package id, platform, version count and update time per repository with releases.

    Taken before pre-release filtering; each maximum is independent.
    """
    released = packages.where(F.col("repository_id").isNotNull()).join(
        releases.select(F.col("project_id").alias("id")), "id", "left_semi")
    return released.groupBy("repository_id").agg(
        F.max("id").alias("project_id"), F.max("platform").alias("platform"),
        F.max("versions_count").alias("versions_count"), F.max("updated_at").alias("updated_at"))


def frequency_metrics(counts: DataFrame, parallel: DataFrame, summary: DataFrame) -> DataFrame:
    """Releases per year-fraction of each type over the release age, and the weighted score."""
    df = (counts.join(parallel.select("repository_id", "first_published_at"), "repository_id")
          .join(summary.select("repository_id", "updated_at"), "repository_id", "left"))
    age = (F.unix_micros("updated_at") - F.unix_micros("first_published_at")).cast("double") / float(MICROS_PER_DAY)
    df = df.withColumn("age_days", age)
    ok = F.col("age_days").isNotNull() & (F.col("age_days") != 0)
    cols = {}
    for k, div in zip(RELEASE_TYPES, params.RELEASE_YEAR_DIVISORS):
        per = 365.0 / div
        cols[f"{k.lower()}_freq"] = F.when(ok, round2(F.col(f"{k.lower()}_count") / (F.col("age_days") / per)))
    df = df.withColumns(cols)
    return df.withColumn("weighted_freq", F.when(ok, round2(normalized(F.col("minor_freq") + F.col("patch_freq")))))


def versioning_table(packages: DataFrame, releases: DataFrame) -> DataFrame:
    """Per repository with releases: summary, counts, mean times, frequencies and the score.

    score = R2(100 * (weighted_count + weighted_meantime + weighted_freq) / n), NULL
    terms counting 0, where n is 3 less one for each of weighted_meantime and
    weighted_freq that is exactly 0.
    """
    kept = kept_releases(repository_releases(packages, releases))
    # Materialised once: counts, tracks, in-track gaps, mean times and frequencies all read it.
    classified = cut_lineage(classify_releases(kept).drop("project_id", "number"))
    parallel = detect_parallel(classified)
    counts = release_count_metrics(classified)
    summary = repo_version_summary(packages, releases)
    means = meantime_metrics(classified, parallel)
    freq = frequency_metrics(counts, parallel, summary).select(
        "repository_id", "age_days", "major_freq", "minor_freq", "patch_freq", "weighted_freq")
    df = (summary.join(counts, "repository_id").join(means, "repository_id", "left")
          .join(freq, "repository_id", "left"))
    n = (F.lit(3.0) - F.col("weighted_meantime").eqNullSafe(0.0).cast("double")
         - F.col("weighted_freq").eqNullSafe(0.0).cast("double"))
    total = (F.coalesce("weighted_count", F.lit(0.0)) + F.coalesce("weighted_meantime", F.lit(0.0))
             + F.coalesce("weighted_freq", F.lit(0.0)))
    return df.select(
        "repository_id", "project_id", "platform", "versions_count", "updated_at",
        "major_count", "minor_count", "patch_count", "weighted_count",
        "major_meantime", "minor_meantime", "patch_meantime", "weighted_meantime",
        "major_freq", "minor_freq", "patch_freq", "weighted_freq",
        round2(F.lit(100.0) * total / n).alias("versioning_score"))


# Metrics of the versioning component that get a population z-score.
VERSIONING_ZSCORE_COLUMNS = ("major_meantime", "minor_meantime", "patch_meantime", "major_count", "minor_count",
                             "patch_count", "major_freq", "minor_freq", "patch_freq", "versioning_score")


# ---------------------------------------------------------------- jobs over stored tables

def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return classify_releases(kept_releases(repository_releases(t.packages, t.releases)))


def prerelease_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept releases of every repository: pre-releases dropped unless nothing else remains."""
    t = Tables(spark, base_dir)
    return kept_releases(repository_releases(t.packages, t.releases)).select(
        "version_id", "repository_id", "project_id", "number", "published_at")


def version_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Major, minor and patch strings of every release number."""
    return Tables(spark, base_dir).releases.select("version_id", *[c.alias(k) for k, c in version_parts().items()])


def release_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAJOR, MINOR, PATCH or FIRST for every kept release."""
    return _classified(spark, base_dir).select("version_id", "repository_id", "release_type")


def release_effective_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date each kept release's number first appeared in its repository."""
    return _classified(spark, base_dir).select("version_id", "repository_id", "effective_at")


def release_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional days since the previous kept release, filed under each release's type."""
    return _classified(spark, base_dir).select("version_id", "repository_id", "release_type",
                                               micros_to_days("gap_micros").alias("gap_days"))


def parallel_release_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories flagged as keeping parallel major lines (three or more falls)."""
    return detect_parallel(_classified(spark, base_dir)).select("repository_id", "falls", "parallel")


def parallel_major_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between starts of adjacent major tracks of parallel repositories."""
    c = _classified(spark, base_dir)
    return major_track_gaps(parallel_lags(c, detect_parallel(c))).select("repository_id", "major",
                                                          micros_to_days("gap_micros").alias("gap_days"))


def parallel_track_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minor and patch event gaps inside each major track of parallel repositories."""
    c = _classified(spark, base_dir)
    return track_event_gaps(parallel_lags(c, detect_parallel(c))).select(
        "repository_id", "major", "version_id", "event_type", micros_to_days("gap_micros").alias("gap_days"))


def release_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Major, minor and patch release counts and the weighted normalised count."""
    return release_count_metrics(_classified(spark, base_dir))


def release_meantime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days between releases per type and the weighted mean-time score."""
    c = _classified(spark, base_dir)
    return meantime_metrics(c, detect_parallel(c))


def release_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly-normalised release frequencies over each repository's release age."""
    t = Tables(spark, base_dir)
    c = classify_releases(kept_releases(repository_releases(t.packages, t.releases)))
    return frequency_metrics(release_count_metrics(c), detect_parallel(c),
                             repo_version_summary(t.packages, t.releases)).select(
        "repository_id", "age_days", "major_freq", "minor_freq", "patch_freq", "weighted_freq")


def version_repo_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest package id, platform, version count and update time per repository with releases."""
    t = Tables(spark, base_dir)
    return repo_version_summary(t.packages, t.releases)


def versioning_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versioning component: all release metrics and the 0-100 score per repository."""
    t = Tables(spark, base_dir)
    return versioning_table(t.packages, t.releases)
