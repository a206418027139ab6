"""The main text of web pages, by message passing over the page's tree.

Every block element and every run of text is a node that is content or not.
Names of elements, classes and ids, and the length, links and punctuation of
texts speak for either; a child mostly shares its parent's kind.  Messages go
up the tree and down again, which gives each text's exact marginal.

How much each of these says is counted on labelled pages: pages whose markup
declares the article.  A made-up page that shows the common kinds of clutter
counts as ten of them, so there is a model for any table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages, at most, that the model is fitted on, each of at most so many characters.
SAMPLE_PAGES = 500
SAMPLE_CHARS = 200_000
_CLUTTER = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies copyright disqus"
    " footer form header legal login masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies search select share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = frozenset("article articlebody content main story entry post".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br"
    " math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_SILENT = frozenset("annotation canvas datalist iframe noscript object script style svg template textarea title".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "button": {"button"}}
_HEADINGS = frozenset(f"h{i}" for i in range(1, 7))
#: What an element's name speaks for.
_NEITHER, _FOR, _AGAINST, _BOTH = range(4)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_EXAMPLE_WEIGHT = 10
_EXAMPLE = (
    "<body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav><div class=cookie-notice>We use cookies.</div>"
    "<article><h1>A walk by the river</h1><p>The path begins behind the old mill and follows the water for an hour, past gardens, two bridges and a weir.</p>"
    "<div class=ad>Buy boots now</div><h2>The way back</h2><ul><li>Take the upper path, which is dry.</li></ul><p>It is short.</p></article>"
    "<aside><p>Other walks that readers liked this month, with maps.</p></aside><section class=comments><p>I went there last week, and the second bridge was closed.</p></section>"
    "<form>Your address</form><footer>All rights reserved.</footer></body>"
)


class Page(HTMLParser):
    """A page's nodes in order: parent, kind of name, and for texts their words and features."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.name, self.text, self.features = [-1], [0], [None], [None]
        self._open, self._tags, self._count = [0], ["#root"], Counter()
        self._in_article = [False]
        self._silent: str | None = None
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        self.feed(html)
        self.close()
        self._end_text()

    def _add(self, name: int, text: str | None = None, features: tuple | None = None) -> int:
        self.parent.append(self._open[-1])
        self.name.append(name)
        self.text.append(text)
        self.features.append(features)
        return len(self.parent) - 1

    def _end_text(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            words = text.count(" ") + 1
            size = 0 if words <= 3 else 1 if words <= 10 else 2 if words <= 30 else 3
            links = 0 if not self._linked else 1 if 2 * self._linked < len(text) else 2
            tag = self._tags[-1]
            place = {"p": 0, "li": 2, "td": 3}.get(tag, 1 if tag[0] == "h" and tag[1:].isdigit() else 4)
            self._add(0, text, (size, links, int(text[-1] in ".!?:;…\"”»"), place))
        self._run, self._linked = [], 0

    def _close_to(self, at: int) -> None:
        self._end_text()
        for tag in self._tags[at:]:
            self._count[tag] -= 1
        del self._tags[at:], self._open[at:], self._in_article[at:]

    def _named(self, tag: str, attrs: list) -> int:
        told = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        parts = {tag, *(w.lower() for w in _NAME_PARTS.findall(told)), *told.lower().split()}
        # An article's own header holds its title.
        against = bool(parts & _CLUTTER) and not (tag == "header" and self._in_article[-1] and not told)
        if against:
            return _BOTH if parts & _ARTICLE or tag in _HEADINGS else _AGAINST
        return _FOR if parts & _ARTICLE else _NEITHER

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._silent = None
        if self._silent:
            return
        if tag in _SILENT:
            self._silent = tag
            return
        if tag in _INLINE:
            self._in_link = tag == "a" or self._in_link
            if tag == "br":
                self._run.append(" ")
            return
        self._end_text()
        if tag in _VOID:
            return
        closes = _CLOSES.get(tag, ())
        while self._tags[-1] == "p" or self._tags[-1] in closes:
            self._close_to(len(self._tags) - 1)
        name = self._named(tag, attrs) if tag not in ("html", "head", "body") else _NEITHER
        self._open.append(self._add(name))
        self._in_article.append(self._in_article[-1] or name == _FOR)
        self._tags.append(tag)
        self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _SILENT and self._silent == tag:
            self._silent = None

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag == self._silent:
                self._silent = None
        elif tag == "a":
            self._in_link = False
        elif tag not in _INLINE and self._count[tag] > 0:
            self._close_to(len(self._tags) - 1 - self._tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._run.append(data)
            if self._in_link:
                self._linked += len(data)


class ContentModel:
    """Potentials of names, text features and parent-child pairs, counted on labelled pages."""

    def __init__(self, pages: list[str]):
        names = np.full((4, 2), 0.5)
        edges = np.full((2, 2), 1.0)
        features = [np.ones((n, 2)) for n in (4, 3, 2, 5)]
        for html in [_EXAMPLE] * _EXAMPLE_WEIGHT + pages:
            page = Page(html)
            label, buried = [0], [False]
            # Alike texts of a page count once, so long comment lists do not make clutter of all paragraphs.
            texts = set()
            for i in range(1, len(page.parent)):
                label.append({_AGAINST: 0, _FOR: 1}.get(page.name[i], label[page.parent[i]]))
                # What lies within named clutter says nothing about other places.
                buried.append(buried[page.parent[i]] or page.name[page.parent[i]] == _AGAINST)
                # A named element's kind follows from its name, not from its parent.
                if not buried[i] and page.name[i] == _NEITHER:
                    edges[label[page.parent[i]], label[i]] += 1
                if page.text[i] is None:
                    names[page.name[i], label[i]] += not buried[i]
                else:
                    texts.add((page.features[i], label[i]))
            for found, kind in texts:
                for table, value in zip(features, found, strict=True):
                    table[value, kind] += 1
        names = names / names.sum(axis=0)
        self.names = [math.log(p[1] / p[0]) for p in names]
        # Few labelled pages would make too much of elements without a telling name.
        self.names[_NEITHER] = min(self.names[_NEITHER], 0.6)
        odds = [np.log((t / t.sum(axis=0))[:, 1] / (t / t.sum(axis=0))[:, 0]) for t in features]
        self.features = [np.clip(o, -1, 1).tolist() for o in odds]
        self.edges = np.clip(edges / edges.sum(axis=1, keepdims=True), 0.005, 0.995).tolist()

    def log_odds(self, page: Page) -> list[float]:
        """Each node's log odds of being content, given the whole page."""
        (stay0, rise), (fall, stay1) = self.edges
        own = [self.names[n] if t is None else sum(table[v] for table, v in zip(self.features, f, strict=True)) for n, t, f in zip(page.name, page.text, page.features, strict=True)]
        up = [0.0] * len(own)
        below, heard = own, {}
        for i in range(len(own) - 1, 0, -1):
            r = math.exp(max(-30.0, min(30.0, below[i])))
            up[i] = math.log((fall + stay1 * r) / (stay0 + rise * r))
            # Alike parts side by side, such as long lists of comments, speak once.
            like = hash((page.name[i], page.features[i], frozenset(heard.pop(i, ()))))
            beside = heard.setdefault(page.parent[i], set())
            if like not in beside:
                beside.add(like)
                below[page.parent[i]] += up[i]
        total = below
        for i in range(1, len(total)):
            above = total[page.parent[i]] - up[i]
            r = math.exp(max(-30.0, min(30.0, above)))
            total[i] += math.log((rise + stay1 * r) / (stay0 + fall * r))
        return total

    def main_text(self, html: str | None) -> str:
        """The texts likelier content than not, in page order, one a line."""
        page = Page(html or "")
        return "\n".join(t for t, odds in zip(page.text, self.log_odds(page), strict=True) if t is not None and odds >= 0)


def fit_on(pages: DataFrame, most: int = SAMPLE_PAGES) -> ContentModel:
    """A model from at most ``most`` of the ``pages`` (html) whose markup declares the article, drawn by a hash."""
    labelled = pages.select("html").filter(F.col("html").rlike(r"(?i)<article\b|articleBody") & (F.length("html") <= SAMPLE_CHARS))
    # Only the hashes are sorted; then the chosen pages are fetched.
    key = F.xxhash64("html").alias("key")
    drawn = labelled.select(key).distinct().orderBy("key").limit(most)
    chosen = labelled.select("html", key).join(F.broadcast(drawn), "key").dropDuplicates(["key"]).orderBy("key")
    return ContentModel([r["html"] for r in chosen.collect()])


def with_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html); null html has empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return with_main_text(pages, fit_on(pages)).withColumn("n_chars", F.length("text").cast("long"))
