"""Field extraction from landed code-host pages and registry answers.

Payloads are raw HTML pages or JSON answers keyed by (source, key).  Each
extractor pulls its fields with anchored regular expressions or ``from_json`` and
keeps those of the latest fetch per key; everything runs as native column
expressions inside one scan.  A body that is missing, not a 200 answer, empty,
truncated or does not contain the expected element yields NULL, so a bad page
affects only its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.tables import Tables

# Elements that must be closed; a paragraph, list item or table cell may be left open.
_CLOSED = "html|body|head|div|span|a|ul|ol|table|section|main|nav|article|header|footer|form|button|h[1-6]|strong|em|b|i"
_UNSEEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
# What stands in a tag after its name; a quoted value may hold any character.
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_INTEGER = r"^-?[0-9]+$"


def _visible(payloads: DataFrame) -> DataFrame:
    """Payloads whose pages have neither comments nor scripts nor styles."""
    return payloads.withColumn("body", F.regexp_replace("body", _UNSEEN, ""))


def _elements(name: str) -> Column:
    """Every opening tag of a name with all that follows up to the next closing one."""
    return F.regexp_extract_all("body", F.lit(rf"(?is)<{name}(?=[\s>]){_ATTRIBUTES}>.*?(?=</{name}\s*>|$)"), 0)


def _content(element: Column) -> Column:
    """What follows an element's opening tag."""
    return F.regexp_replace(element, rf"^<{_ATTRIBUTES}>", "")


def _attribute(element: Column, name: str) -> Column:
    """Value of an attribute of an element's opening tag, quoted or not; NULL where it has none."""
    before = r"""^<(?:[^>"']|"[^"]*"|'[^']*')*?"""
    pattern = rf"""(?is){before}\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.when(element.rlike(pattern), F.concat(*[F.regexp_extract(element, pattern, i) for i in (1, 2, 3)]))


def _has_class(element: Column, name: str) -> Column:
    return F.coalesce(_attribute(element, "class").rlike(rf"(^|\s){name}(\s|$)"), F.lit(False))


def latest_payloads(payloads: DataFrame, sources: list[str], **fields: Column) -> DataFrame:
    """``fields`` of the latest fetch per (source, key) of the given sources.

    The fields are taken from every fetch first, NULL where the answer is not a 200 with a
    body, so that only they travel to the grouped ``max`` that picks the latest fetch.
    """
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0)
    found = payloads.where(F.col("source").isin(*sources)).select(
        "source", "key", "fetched_at", "status", *[F.when(ok, value).alias(name) for name, value in fields.items()])
    return (found.groupBy("source", "key").agg(F.max(F.struct("fetched_at", "status", *fields)).alias("_p"))
            .select("source", "key", *[f"_p.{name}" for name in fields]))


def complete_html() -> Column:
    """Whether a page was received whole: it ends outside a tag and closes what it opens.

    A doctype and several top-level elements are all right.
    """
    opened = F.regexp_count("body", F.lit(rf"(?i)<({_CLOSED})(?=[\s>]){_ATTRIBUTES}>"))
    closed = F.regexp_count("body", F.lit(rf"(?i)</({_CLOSED})\s*>"))
    return F.col("body").rlike(r"(?s)<[A-Za-z].*>\s*$") & (opened == closed)


def _first_int(text: Column) -> Column:
    """First integer (thousands commas allowed) in ``text``; NULL when there is none."""
    digits = F.regexp_replace(F.regexp_extract(text, r"([0-9][0-9,]*)", 1), ",", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def _anchor_count(word: str) -> Column:
    """First integer of the first anchor whose tag-stripped text contains ``word``."""
    texts = F.transform(_elements("a"), lambda x: F.regexp_replace(x, rf"<{_ATTRIBUTES}>", ""))
    hit = F.get(F.filter(texts, lambda x: x.contains(word)), 0)
    return F.when(complete_html(), _first_int(hit))


def extract_issue_pr_counts(payloads: DataFrame) -> DataFrame:
    pages = latest_payloads(_visible(payloads), ["issues_page", "pulls_page"], open=_anchor_count("Open"), closed=_anchor_count("Closed"))
    issues = F.col("source") == "issues_page"
    return pages.groupBy(F.col("key").alias("full_name")).agg(
        F.max(F.when(issues, F.col("open"))).alias("open_issues_count"),
        F.max(F.when(issues, F.col("closed"))).alias("closed_issues_count"),
        F.max(F.when(~issues, F.col("open"))).alias("open_pr_count"),
        F.max(F.when(~issues, F.col("closed"))).alias("closed_pr_count"))


def extract_docs_link(payloads: DataFrame) -> DataFrame:
    wanted = F.filter(_elements("a"), lambda a: _has_class(a, "text-bold") & (_attribute(a, "role") == "link") & (_attribute(a, "target") == "_blank"))
    return latest_payloads(_visible(payloads), ["about_page"], docs_url=_attribute(F.get(wanted, 0), "href")).select("key", "docs_url")


def _suffixed_number(text: Column) -> Column:
    """'1.5K' -> 1500, '4.1M' -> 4100000, '912' -> 912, multiplied exactly in decimal."""
    t = F.regexp_replace(F.trim(text), ",", "")
    m = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*([KMB]?)$", 1)
    suffix = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*([KMB]?)$", 2)
    scale = (F.when(suffix == "K", F.lit(1000)).when(suffix == "M", F.lit(1_000_000))
             .when(suffix == "B", F.lit(1_000_000_000)).otherwise(F.lit(1)))
    value = m.try_cast("decimal(30,6)") * scale.cast("decimal(12,0)")
    return F.when(m != "", F.floor(value).try_cast("bigint"))


def extract_page_downloads(payloads: DataFrame) -> DataFrame:
    """Total downloads from NuGet, Haxelib, Hackage and Sublime HTML pages."""
    src = F.col("source")
    with_class = lambda name: F.get(F.filter(_elements("span"), lambda span: _has_class(span, name)), 0)
    cells = F.transform(_elements("td"), _content)
    digit_cells = F.filter(cells, lambda c: c.rlike(r"^[0-9]+$"))
    haxelib = F.when(F.size(digit_cells) > 0,
                     F.aggregate(digit_cells, F.lit(0).cast("bigint"), lambda acc, c: F.try_add(acc, c.try_cast("bigint"))))
    total_cells = F.filter(cells, lambda c: c.contains(" total"))
    last_total = F.get(total_cells, F.size(total_cells) - 1)
    hackage_digits = F.regexp_extract(last_total, r"([0-9][0-9,]*) total", 1)
    hackage = F.regexp_replace(hackage_digits, ",", "").try_cast("bigint")
    title = F.regexp_replace(_attribute(with_class("installs"), "title"), ",", "")
    sublime = F.when(title.rlike(r"^[0-9]+$"), title.try_cast("bigint"))
    value = (F.when(src == "nuget", _suffixed_number(_content(with_class("download-info-content"))))
             .when(src == "haxelib", haxelib)
             .when(src == "hackage", hackage)
             .when(src == "sublime", sublime))
    return latest_payloads(_visible(payloads), ["nuget", "haxelib", "hackage", "sublime"], total_downloads=F.when(complete_html(), value))


def _json_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def extract_api_downloads(payloads: DataFrame) -> DataFrame:
    """Download counts from Rubygems, CocoaPods, Packagist, Emacs and NPM JSON answers."""
    src = F.col("source")
    parsed = F.json_object_keys("body").isNotNull()
    members = F.from_json("body", "map<string,string>")
    total = (F.when(src == "rubygems", _json_int(F.get_json_object("body", "$.total_downloads")))
             .when(src == "cocoapods", _json_int(F.get_json_object("body", "$.stats.download_total")))
             .when(src == "packagist", _json_int(F.get_json_object("body", "$.package.downloads.total")))
             .when(src == "emacs", _json_int(F.element_at(members, F.col("key")))))
    recent = F.when(src == "npm", _json_int(F.get_json_object("body", "$.downloads")))
    return latest_payloads(payloads, ["rubygems", "cocoapods", "packagist", "emacs", "npm"],
                           total_downloads=F.when(parsed, total), recent_downloads=F.when(parsed, recent))


def extract_version_totals(payloads: DataFrame) -> DataFrame:
    """All-time Clojars downloads: the sum of each artifact's version-to-count map."""
    counts = F.from_json("body", "map<string,bigint>")
    total = F.aggregate(F.map_values(counts), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    known = F.json_object_keys("body").isNotNull() & counts.isNotNull()
    return latest_payloads(payloads, ["clojars"], total_downloads=F.when(known, total)).select("key", "total_downloads")


# ---------------------------------------------------------------- jobs over stored tables

def issue_pr_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and closed issue and pull request counts per repository from list pages."""
    return extract_issue_pr_counts(Tables(spark, base_dir).payloads)


def docs_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documentation link per repository from its about page."""
    return extract_docs_link(Tables(spark, base_dir).payloads)


def registry_page_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total downloads from registry HTML pages."""
    return extract_page_downloads(Tables(spark, base_dir).payloads)


def registry_api_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and recent downloads from registry JSON answers."""
    return extract_api_downloads(Tables(spark, base_dir).payloads)


def download_version_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time downloads of each Clojars artifact."""
    return extract_version_totals(Tables(spark, base_dir).payloads)
