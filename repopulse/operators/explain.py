"""JSON explanations of component scores, their NaN-filled templates, and unpacking.

A component document is::

    {"component_score": {"score": s, "z-score": z},
     "subcomponents_score": [{"column": c, "actual_value": v, "z-score": z}, ...]}

in column order.  A missing value is the string "NaN"; a ``z-score`` member is
present only for metrics that get a population z-score.  Values keep their type
(number or string) by passing through ``variant`` on the way to ``to_json``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.operators.stats import ZSCORE_SUFFIX

_NAN = "NaN"


def _value(c: str) -> Column:
    return F.coalesce(F.col(c).cast("variant"), F.parse_json(F.lit(json.dumps(_NAN))))


def component_json_col(score_col: str, columns, zscored, suffix: str = ZSCORE_SUFFIX) -> Column:
    """JSON explanation of ``score_col`` with one sub-component per column of ``columns``."""
    zs = set(zscored)
    comp = [_value(score_col).alias("score")]
    if score_col in zs:
        comp.append(_value(score_col + suffix).alias("z-score"))
    items = []
    for c in columns:
        fields = [F.lit(c).alias("column"), _value(c).alias("actual_value")]
        if c in zs:
            fields.append(_value(c + suffix).alias("z-score"))
        items.append(F.to_json(F.struct(*fields)))
    head = F.to_json(F.struct(*comp))
    return F.concat(F.lit('{"component_score": '), head, F.lit(', "subcomponents_score": ['),
                    F.concat_ws(", ", *items), F.lit("]}"))


def nan_json(score_col: str, columns, zscored) -> str:
    """The document ``component_json_col`` gives when every value is missing."""
    zs = set(zscored)
    comp = {"score": _NAN}
    if score_col in zs:
        comp["z-score"] = _NAN
    items = []
    for c in columns:
        item = {"column": c, "actual_value": _NAN}
        if c in zs:
            item["z-score"] = _NAN
        items.append(item)
    compact = {"separators": (",", ":")}
    return ('{"component_score": ' + json.dumps(comp, **compact) + ', "subcomponents_score": ['
            + ", ".join(json.dumps(i, **compact) for i in items) + "]}")


def fill_missing_json(df: DataFrame, templates: dict[str, str]) -> DataFrame:
    """Replace a NULL ``<component>_json`` with its NaN template."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(t)) for c, t in templates.items()})


JSON_SCHEMA = ("struct<component_score:struct<score:string,`z-score`:string>,"
               "subcomponents_score:array<struct<column:string,actual_value:string,`z-score`:string,"
               "reason:string,description:string>>>")


def _number(text: Column) -> Column:
    """Numeric value of a JSON member; the "NaN" sentinel, text and '0'-as-missing aside."""
    v = text.try_cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def unpack_json(scores: DataFrame, components) -> DataFrame:
    """One row per repository, component and metric with value and z-score.

    The component score itself is the row whose metric is ``score``.  "NaN" and absent
    z-scores become NULL; a textual value (such as a license name) stays in ``value_text``.
    """
    parts = []
    for comp in components:
        doc = F.from_json(F.col(f"{comp}_json"), JSON_SCHEMA)
        head = scores.select("repository_id", F.lit(comp).alias("component"), F.lit("score").alias("metric"),
                             doc["component_score"]["score"].alias("value_text"),
                             doc["component_score"]["z-score"].alias("zscore_text"),
                             F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("description"))
        subs = (scores.select("repository_id", F.lit(comp).alias("component"),
                              F.inline_outer(doc["subcomponents_score"]))
                .where(F.col("column").isNotNull())
                .select("repository_id", "component", F.col("column").alias("metric"),
                        F.col("actual_value").alias("value_text"), F.col("z-score").alias("zscore_text"),
                        "reason", "description"))
        parts += [head, subs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("repository_id", "component", "metric",
                      F.when(F.col("value_text") != _NAN, F.col("value_text")).alias("value_text"),
                      _number(F.col("value_text")).alias("value"),
                      _number(F.col("zscore_text")).alias("zscore"), "reason", "description")
