"""Community evidence and the community component score.

Evidence per repository: presence of a homepage, README and contributing guide;
a governance mention in the README; open and closed issue and pull request
counts; mean weekly commits; how many leading contributors hold under 55% of
commits; and statistics of matching social posts and Q&A questions.

Search hits are deduplicated and capped per search term before they meet the
repositories, and the cap is a ``row_number() <= cap`` filter that Spark turns
into a per-partition top-k ahead of the shuffle, so a very popular term never
sends all its rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse import params
from repopulse.functions.scoring import match_key, presence_flag, ratio, round2, s_shape
from repopulse.operators.pages import extract_issue_pr_counts
from repopulse.sources.tables import Tables

# Characters stripped once from each end of a social search term.
TERM_EDGE_CHARACTERS = ".-+*$:;!?,"


def with_search_terms(repos: DataFrame) -> DataFrame:
    """Add ``social_term`` and ``qa_term`` derived from ``full_name``.

    The Q&A term is the part after the first '/'.  The social term is that part less
    one leading and one trailing edge character; a bare 'http' becomes the full name.
    """
    part = F.expr("substr(full_name, instr(full_name, '/') + 1)")
    cls = "[" + "".join("\\" + c for c in TERM_EDGE_CHARACTERS) + "]"
    social = F.regexp_replace(F.regexp_replace(part, "^" + cls, ""), cls + "$", "")
    return repos.withColumns({
        "social_term": F.when(social == "http", F.col("full_name")).otherwise(social),
        "qa_term": part,
    })


def _top_per_term(df: DataFrame, order: list, cap: int | None) -> DataFrame:
    if cap is None:
        return df
    w = Window.partitionBy("term_key").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")


def post_stats_by_term(tweets: DataFrame, cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    """Per normalised term: the ``cap`` newest distinct posts and sums of their counts."""
    posts = (tweets.withColumn("term_key", match_key("term"))
             .groupBy("term_key", "tweet_id")
             .agg(F.max(F.struct("created_at", "retweet_count", "reply_count", "like_count",
                                 "quote_count")).alias("_t"))
             .select("term_key", "tweet_id", "_t.*"))
    kept = _top_per_term(posts, [F.desc("created_at"), F.desc("tweet_id")], cap)
    return kept.groupBy("term_key").agg(
        F.count(F.lit(1)).alias("tweet_count"), F.sum("retweet_count").alias("retweet_count"),
        F.sum("reply_count").alias("reply_count"), F.sum("like_count").alias("like_count"),
        F.sum("quote_count").alias("quote_count"))


TWEET_COLUMNS = ("tweet_count", "retweet_count", "reply_count", "like_count", "quote_count")
QUESTION_COLUMNS = ("question_count", "view_count", "answer_count", "score", "is_answered")


def repo_tweet_stats(repos: DataFrame, tweets: DataFrame, cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    stats = post_stats_by_term(tweets, cap)
    r = with_search_terms(repos).select("id", match_key("social_term").alias("term_key"))
    return r.join(stats, "term_key", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in TWEET_COLUMNS])


def question_stats_by_term(questions: DataFrame, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                           days: int = params.QUESTION_WINDOW_DAYS,
                           cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    """Per normalised term: the ``cap`` most recently active questions created in the window."""
    end = dt.datetime.fromisoformat(as_of_date).replace(tzinfo=dt.timezone.utc)
    start = end - dt.timedelta(days=days)
    recent = (questions.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
              .withColumn("term_key", match_key("term")))
    kept = _top_per_term(recent, [F.col("last_activity_at").desc_nulls_last(), F.desc("question_id")], cap)
    return kept.groupBy("term_key").agg(
        F.count(F.lit(1)).alias("question_count"), F.sum("view_count").alias("view_count"),
        F.sum("answer_count").alias("answer_count"), F.sum("score").alias("score"),
        F.count_if("is_answered").alias("is_answered"))


def repo_question_stats(repos: DataFrame, questions: DataFrame, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                        days: int = params.QUESTION_WINDOW_DAYS,
                        cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    stats = question_stats_by_term(questions, as_of_date, days, cap)
    r = with_search_terms(repos).select("id", match_key("qa_term").alias("term_key"))
    return r.join(stats, "term_key", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUESTION_COLUMNS])


def contributor_spread(commits: DataFrame, percent: int = params.CONCENTRATION_PERCENT) -> DataFrame:
    """Per repository: entries, total commits, and how many leading entries hold < percent.

    Entries are first collapsed to one row per distinct commit count (a partial
    aggregate, so a repository with very many contributors still shuffles little).
    Within a group of ``n`` entries with ``v`` commits each, preceded by ``b`` commits
    of larger entries, the k-th entry has cumulative ``b + k*v``; the number of k with
    ``100*(b + k*v) < percent*total`` follows in closed form, in integers.
    """
    values = (commits.dropDuplicates()
              .groupBy("full_name", "commits").agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("full_name")
    before = Window.partitionBy("full_name").orderBy(F.desc("commits")).rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumns({
        "total": F.sum(F.col("commits") * F.col("n")).over(whole),
        "entries": F.sum("n").over(whole),
        "before": F.coalesce(F.sum(F.col("commits") * F.col("n")).over(before), F.lit(0)),
    })
    room = F.col("total") * percent - F.col("before") * 100
    k = (F.when(room <= 0, F.lit(0))
         .when(F.col("commits") <= 0, F.col("n"))
         .otherwise(F.least(F.col("n"), F.floor((room - 1) / (F.col("commits") * 100)))))
    return values.groupBy("full_name").agg(
        F.first("entries").alias("contributors"), F.first("total").alias("total_commits"),
        F.sum(k).cast("int").alias("contrib_stats"))


def weekly_commit_mean_col(weeks: str = "commit_weeks"):
    total = F.aggregate(F.col(weeks), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return F.when(F.size(weeks) > 0, round2(total.cast("double") / F.size(weeks)))


def latest_readmes(repo_files: DataFrame) -> DataFrame:
    """Root README.md per repository: latest fetch, then longest, then greatest content."""
    return (repo_files.where(F.col("path") == "README.md")
            .groupBy("full_name")
            .agg(F.max(F.struct("fetched_at", F.length("content").alias("len"), "content")).alias("_r"))
            .select("full_name", F.col("_r.content").alias("readme")))


def with_readme(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    return repos.join(latest_readmes(repo_files), "full_name", "left").withColumn(
        "readme", F.coalesce(F.col("readme"), F.lit("")))


def governance_col(readme: str = "readme", keywords=params.GOVERNANCE_KEYWORDS):
    """1 when a white-space token of the lower-cased README equals a keyword."""
    tokens = F.split(F.lower(F.col(readme)), r"(?U)\s+")
    words = F.array(*[F.lit(k) for k in sorted(set(keywords))])
    return F.when(F.exists(tokens, lambda t: F.array_contains(words, t)), F.lit(1)).otherwise(F.lit(0))


def fundamental_col():
    return round2(20.0 * (0.4 * F.col("homepage") + 0.3 * F.col("has_contributing")
                          + 0.2 * F.col("has_readme") + 0.1 * F.col("governance")))


def github_activity_col():
    z = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in (
        "open_issues_count", "open_pr_count", "closed_issues_count", "closed_pr_count", "weekly_commits",
        "contrib_stats")}
    return round2(5.0 * (s_shape(z["open_issues_count"]) + s_shape(z["open_pr_count"])
                         + s_shape(z["closed_issues_count"]) + s_shape(z["closed_pr_count"]))
                  + 10.0 * (s_shape(z["weekly_commits"]) + s_shape(z["contrib_stats"])))


def twitter_activity_col():
    return round2(5.0 * (ratio("like_count", "tweet_count") + ratio("retweet_count", "tweet_count")
                         + s_shape(F.col("reply_count") + F.col("quote_count")) + s_shape("tweet_count")))


def stack_activity_col():
    return round2(5.0 * (s_shape("question_count") + ratio("is_answered", "question_count")
                         + ratio("view_count", "question_count") + ratio("answer_count", "question_count")))


def community_evidence(repos: DataFrame, repo_files: DataFrame, payloads: DataFrame, commits: DataFrame,
                       tweets: DataFrame, questions: DataFrame, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                       keywords=params.GOVERNANCE_KEYWORDS, cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    """One row per repository with every input of the community score."""
    base = repos.select("id", "full_name", "homepage", "has_readme", "has_contributing", "commit_weeks")
    # The README is reduced to its flag here, so that no later join moves its text.
    df = (with_readme(base, repo_files).withColumn("governance", governance_col(keywords=keywords)).drop("readme")
          .join(extract_issue_pr_counts(payloads), "full_name", "left")
          .join(contributor_spread(commits).select("full_name", "contrib_stats"), "full_name", "left")
          .join(repo_tweet_stats(repos, tweets, cap), "id", "left")
          .join(repo_question_stats(repos, questions, as_of_date, cap=cap), "id", "left"))
    return df.select(
        F.col("id").alias("repository_id"), "full_name",
        presence_flag("homepage").alias("homepage"), presence_flag("has_contributing").alias("has_contributing"),
        presence_flag("has_readme").alias("has_readme"),
        "open_issues_count", "closed_issues_count", "open_pr_count", "closed_pr_count",
        *TWEET_COLUMNS, *QUESTION_COLUMNS,
        weekly_commit_mean_col().alias("weekly_commits"), "contrib_stats",
        "governance")


def score_community(evidence: DataFrame) -> DataFrame:
    """Add the four parts and the community score (NULL if any part is NULL)."""
    df = evidence.withColumns({
        "fundamental_score": fundamental_col(),
        "github_activity": github_activity_col(),
        "twitter_activity": twitter_activity_col(),
        "stackoverflow_activity": stack_activity_col(),
    })
    return df.withColumn("community_score", round2(
        F.col("fundamental_score") + F.col("github_activity") + F.col("twitter_activity")
        + F.col("stackoverflow_activity")))


# Inputs of the community score that get a population z-score (counts before zero filling).
COMMUNITY_ZSCORE_COLUMNS = ("open_issues_count", "closed_issues_count", "open_pr_count", "closed_pr_count",
                            "weekly_commits", "contrib_stats", "twitter_activity", "stackoverflow_activity",
                            "community_score")


# ---------------------------------------------------------------- jobs over stored tables

def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Social and Q&A search terms of every repository."""
    return with_search_terms(Tables(spark, base_dir).repositories).select("id", "full_name", "social_term",
                                                                          "qa_term")


def tweet_stats(spark: SparkSession, base_dir: str, cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    """Counts and sums of the newest matching social posts per repository."""
    t = Tables(spark, base_dir)
    return repo_tweet_stats(t.repositories, t.tweets, cap)


def question_stats(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE,
                   days: int = params.QUESTION_WINDOW_DAYS, cap: int | None = params.SEARCH_HIT_CAP) -> DataFrame:
    """Counts and sums of the most active recent matching questions per repository."""
    t = Tables(spark, base_dir)
    return repo_question_stats(t.repositories, t.questions, as_of_date, days, cap)


def contributor_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading contributors holding under 55% of commits, per repository."""
    return contributor_spread(Tables(spark, base_dir).contributor_commits)


def weekly_commit_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean commits per week over the last year, per repository."""
    return Tables(spark, base_dir).repositories.select("id", weekly_commit_mean_col().alias("weekly_commits"))


def readme_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of each repository's root README.md as last fetched ('' when absent)."""
    t = Tables(spark, base_dir)
    return with_readme(t.repositories.select("id", "full_name"), t.repo_files).select("id", "full_name", "readme")


def governance_flag(spark: SparkSession, base_dir: str, keywords=params.GOVERNANCE_KEYWORDS) -> DataFrame:
    """1 when a repository's README mentions a governance keyword as a whole token."""
    t = Tables(spark, base_dir)
    return with_readme(t.repositories.select("id", "full_name"), t.repo_files).select(
        "id", governance_col(keywords=keywords).alias("governance"))


def presence_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Homepage, README and contributing-guide presence flags per repository."""
    return Tables(spark, base_dir).repositories.select(
        "id", *[presence_flag(c).alias(c) for c in ("homepage", "has_readme", "has_contributing")])


def _community(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    t = Tables(spark, base_dir)
    return score_community(community_evidence(t.repositories, t.repo_files, t.payloads, t.contributor_commits,
                                              t.tweets, t.questions, as_of_date))


def fundamental_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-20 points for homepage, contributing guide, README and governance mention."""
    t = Tables(spark, base_dir)
    df = with_readme(t.repositories.select("id", "full_name", "homepage", "has_readme", "has_contributing"),
                     t.repo_files)
    df = df.select("id", *[presence_flag(c).alias(c) for c in ("homepage", "has_readme", "has_contributing")],
                   governance_col().alias("governance"))
    return df.select("id", fundamental_col().alias("fundamental_score"))


def github_activity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-30 points from issue and pull request counts, weekly commits and contributor spread."""
    t = Tables(spark, base_dir)
    df = (t.repositories.select("id", "full_name", weekly_commit_mean_col().alias("weekly_commits"))
          .join(extract_issue_pr_counts(t.payloads), "full_name", "left")
          .join(contributor_spread(t.contributor_commits).select("full_name", "contrib_stats"), "full_name", "left"))
    return df.select("id", github_activity_col().alias("github_activity"))


def twitter_activity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-20 points from matching social posts."""
    t = Tables(spark, base_dir)
    return repo_tweet_stats(t.repositories, t.tweets).select("id", twitter_activity_col().alias("twitter_activity"))


def stack_activity_score(spark: SparkSession, base_dir: str,
                         as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    """0-20 points from recent matching Q&A questions."""
    t = Tables(spark, base_dir)
    return repo_question_stats(t.repositories, t.questions, as_of_date).select(
        "id", stack_activity_col().alias("stackoverflow_activity"))


def community_score(spark: SparkSession, base_dir: str, as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    """The community component and its four parts per repository."""
    return _community(spark, base_dir, as_of_date).select(
        F.col("repository_id").alias("id"), "fundamental_score", "github_activity", "twitter_activity",
        "stackoverflow_activity", F.col("community_score").alias("community"))


def community_evidence_build(spark: SparkSession, base_dir: str,
                             as_of_date: str = params.DEFAULT_AS_OF_DATE) -> DataFrame:
    """Community evidence per repository: the input table of the community score."""
    t = Tables(spark, base_dir)
    return community_evidence(t.repositories, t.repo_files, t.payloads, t.contributor_commits, t.tweets,
                              t.questions, as_of_date)
