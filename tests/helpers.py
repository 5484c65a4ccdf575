"""Builders of small evidence tables for unit tests."""

from __future__ import annotations

import datetime as dt

from repopulse.sources.tables import SCHEMAS

BASE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def day(n: float) -> dt.datetime:
    return BASE + dt.timedelta(days=n)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of table ``name``; absent fields are NULL."""
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def release_tables(spark, cases: dict[int, list[tuple[str, float | None]]], updated: dict[int, float] | None = None):
    """packages and releases for {repository_id: [(number, day), ...]}, one package per repository."""
    packages, releases = [], []
    vid = 0
    for rid, rels in cases.items():
        upd = (updated or {}).get(rid, 365)
        packages.append({"id": rid * 10, "name": f"p{rid}", "platform": "Pypi", "repository_id": rid,
                         "dependents_count": 0, "versions_count": len(rels), "updated_at": day(upd)})
        for number, d in rels:
            vid += 1
            releases.append({"version_id": vid, "project_id": rid * 10, "number": number,
                             "published_at": None if d is None else day(d), "updated_at": day(upd)})
    return frame(spark, "packages", packages), frame(spark, "releases", releases)
