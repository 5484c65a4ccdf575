"""Counts and links taken from whole, cut and oddly built pages; all pages are made up for the tests."""

import datetime as dt

import pytest

from repopulse.operators.pages import extract_api_downloads, extract_docs_link, extract_issue_pr_counts, extract_page_downloads
from tests.helpers import frame

LINKS = '<a href="?q=open">8,227 Open</a><a>12 Closed</a>'
DOCS = '<a target="_blank" class="x text-bold" role="link" href="https://d.example">docs</a>'


def payload(spark, source, *bodies, key="k"):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return frame(spark, "payloads", [{"source": source, "key": key, "status": 200 if body else 404, "body": body,
                                      "fetched_at": start + dt.timedelta(days=i)} for i, body in enumerate(bodies)])


@pytest.mark.parametrize("body, expected", [
    (f"<div>{LINKS}</div>", (8227, 12)),
    (f"<!DOCTYPE html>\n<!-- x --><html><body><p>open<div>{LINKS}</div></body></html>\n", (8227, 12)),
    (f"<div>head</div><div>{LINKS}</div>", (8227, 12)),
    (f"<html><div>{LINKS}</div>", (None, None)),
    (f"<div>{LINKS}</div><di", (None, None)),
    ("<div><a>99999999999999999999 Open</a></div>", (None, None)),
    ("<div><!-- <a>9 Open</a> --><a>5 Open</a></div>", (5, None)),
    ("<div><script>'<a>9 Open</a>'</script><a>5 Open</a></div>", (5, None)),
    ("<DIV><A HREF='x'>5 Open</A><a><b title='8>7'>6</b> Closed</a></DIV>", (5, 6)),
    ('<div><a title="a>b 7">5 Open</a></div>', (5, None)),
])
def test_issue_counts(spark, body, expected):
    row = extract_issue_pr_counts(payload(spark, "issues_page", body)).first()
    assert (row.open_issues_count, row.closed_issues_count, row.open_pr_count) == (*expected, None)


def test_latest_fetch_holds(spark):
    assert extract_docs_link(payload(spark, "about_page", f"<div>{DOCS}</div>", None)).first().docs_url is None
    assert extract_docs_link(payload(spark, "about_page", None, f"<div>{DOCS}<p>cut he")).first().docs_url == "https://d.example"


@pytest.mark.parametrize("body, expected", [
    (f"<!-- {DOCS} --><a class='text-bold' role='link' target='_blank' href='/a\"b'>x</a>", '/a"b'),
    ("<A Class=text-bold Role=link Target=_blank Href=/plain>x</A>", "/plain"),
    ("<a title=\" href='no'\" class='text-bold' role='link' target='_blank'>x</a>", None),
    ("<a class='text-bolder' role='link' target='_blank' href='/a'>x</a>", None),
])
def test_docs_links(spark, body, expected):
    assert extract_docs_link(payload(spark, "about_page", body)).first().docs_url == expected


@pytest.mark.parametrize("source, body, expected", [
    ("nuget", "<div><!-- <span class='download-info-content'>9</span> --><SPAN title='>' class='a download-info-content'>1.5K</SPAN></div>", 1500),
    ("haxelib", "<table><!-- <td>5</td> --><TD title='>'>12</TD><td>x 1</td></table>", 12),
    ("sublime", "<div><span title='1,200' class='installs'>x</span></div>", 1200),
    ("hackage", "<table><tr><td>1,360 total (7 in the last 30 days)</td></tr></table>", 1360),
    ("haxelib", "<table><td>12</td><td>30</td></table>", 42),
    ("sublime", '<div><span class="installs" title="99999999999999999999">x</span></div>', None),
])
def test_page_downloads(spark, source, body, expected):
    assert extract_page_downloads(payload(spark, source, body)).first().total_downloads == expected


def test_huge_number_in_an_answer(spark):
    answers = payload(spark, "rubygems", '{"total_downloads": 99999999999999999999}')
    assert extract_api_downloads(answers).first().total_downloads is None
