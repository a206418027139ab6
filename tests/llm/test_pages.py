"""Web archives round trip, and main text of pages."""

from __future__ import annotations

import base64
import hashlib

import pytest

from petreach.llm.html_content import ContentModel, fit_on, with_main_text
from petreach.llm.warc import captures, read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest int, part string"


def test_archives_return_every_page(spark, tmp_path):
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(3, "http://a/", "<p>é</p>", 1, ""), (1, "http://b/\r\nX: y", "<p>é</p>", 1, ""), (2, None, None, 1, ""), (4, "u", inner, 1, ""), (5, "u", "x" * 300_000, 1, ""), (6, "u", "", 1, ""), (6, "u", "", 1, "")]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA), path)
    found = []
    rows_found = captures(read_records(spark, path)).collect()
    page_of = {r.capture_id: int(r.metadata.split(": ")[1]) for r in rows_found}
    for r in rows_found:
        page = int(r.metadata.split(": ")[1])
        found.append((page, r.response.type, r.response.payload_bytes, r.response.payload_digest, page_of.get(r.response.refers_to), bytes(r.response.content)))
    expected = []
    for page, _, html, *_ in rows:
        data = (html or "").encode()
        first = {3: 1, 6: 2}.get(page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, "revisit" if first else "response", len(data), digest, first, b"" if first else data))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_archives(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert captures(read_records(spark, path)).collect() == []


def test_main_text_leaves_clutter_out(spark):
    comments = "<p>I read this twice, and I still think that the second part is better than the first.</p>" * 30
    story = "<h1>Tea &amp; cake</h1><p>One  long\n paragraph about tea, <b>with bold</b> words, that goes on for a while.<p>Short."
    rows = [
        (1, "a", f"<nav><a href=/>Home</a></nav><article>{story}<div class='ad'>Buy now</div></article><section id=comments>{comments}</section>", 1, ""),
        (2, "b", f"<div><a href=/>Home</a></div><div>{story}</div><script>var a='<p>no</p>'</script><footer>&copy; us</footer>", 1, ""),
        (3, None, None, 1, ""),
        (None, "d", "<div>" * 5000, 1, ""),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    text = "Tea & cake\nOne long paragraph about tea, with bold words, that goes on for a while.\nShort."
    assert {r.url: r.text for r in with_main_text(pages, fit_on(pages)).collect()} == {"a": text, "b": text, None: "", "d": ""}
    none = pages.limit(0)
    assert with_main_text(none, fit_on(none)).collect() == []


ARTICLE = "<h1>Tea time</h1><p>One long paragraph about tea, with words that go on for a while, until the end of it.</p><p>Short.</p>"
NAV = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize(
    "html",
    [
        f"<body><form>{NAV}<article>{ARTICLE}</article></form></body>",
        f"<body><div class='content has-sidebar'>{NAV}<article>{ARTICLE}</article><aside>More walks</aside></div></body>",
        f"<article>{ARTICLE.replace('<h1>', '<h1 class=page-header>')}</article>",
        f"<html><head><title>x</title><article>{ARTICLE}</article>",
        f"<body>{NAV}<button>Menu<article>{ARTICLE}</article></body>",
        f"<article>{ARTICLE.replace('about tea', 'about <math><mi>tea</mi></math>')}</article>",
    ],
)
def test_no_name_alone_discards_an_article(html):
    model = ContentModel([f"<body>{NAV}<article>{ARTICLE}</article><footer>All rights reserved</footer></body>"] * 50)
    assert model.main_text(html).split("\n") == ["Tea time", "One long paragraph about tea, with words that go on for a while, until the end of it.", "Short."]
