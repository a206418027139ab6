"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns find what stands by itself in its usual form; those spans always
count.  They miss what is disguised or runs into its neighbours, such as a phone
number with a card number after it.  So generous generators propose every part
of a row of digits, and every disguised address, that might be meant.  Boosted
trees judge each proposal by its format and by what is around it, and those above
a threshold for their kind are added.

The trees learn from passages of the documents into which invented values and
harmless numbers were put at known places.  The thresholds come from further
passages that were not learnt from.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petreach.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
#: At most so many documents lend passages to learn from; a passage is PASSAGE characters long.
SAMPLE_TEXTS = 500
PASSAGE = 400
LEARNT_PASSAGES = 4000
#: Of the added spans of a kind, at least this share must be right on the passages kept for the thresholds.
PRECISION = 0.995
_AT_ONCE = 20_000
#: Nobody writes one number in more groups of digits.
_MOST_GROUPS = 8

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9+][\x20().0-9+-]{3,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_AT = re.compile(r" ?(?:[\[({]at[\])}]|@) ?| at ", re.IGNORECASE)
_SPOKEN_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[A-Za-z0-9-]{1,63}+){1,5}", re.IGNORECASE)
#: Words that often stand before personal data, and before other numbers.
_CUES = re.compile(r"(?:tel|phone|call|mobile|fax|card|visa|paid|ip|host|from|mail|write|contact)[.:]? ?$", re.IGNORECASE)
_OTHER_CUES = re.compile(r"(?:no|order|isbn|version|page|on|since|id|ref|total|section)[.:]? ?$", re.IGNORECASE)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_ip(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start, after = at, at + 1
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, after)):
            yield start, 0, domain.end()
            after = domain.end()
        free, at = after, text.find("@", after)


def plain_spans(text: str, numbers: list[re.Match] | None = None) -> list[Span]:
    """(start, kind, end) of what the fixed patterns find, sorted; ``kind`` is a place in KINDS."""
    found = list(_emails(text))
    for run in _NUMBERS.finditer(text) if numbers is None else numbers:
        own, at = run[0], run.start()
        found += [(at + m.start(), 1, at + m.end()) for m in _IP.finditer(own) if _is_ip(m[0].split("."))]
        for m in _CARD.finditer(own):
            if 12 <= len(digits := _only_digits(m[0])) <= 19 and _luhn(digits):
                found.append((at + m.start(), 2, at + m.end()))
        found += [(at + m.start(), 3, at + m.end()) for m in _PHONE.finditer(own) if 9 <= len(_only_digits(m[0])) <= 15]
    return sorted(found)


def _side(text: str, at: int) -> int:
    """What kind of character is at a place: none or a blank 0, a mark 1, a letter 2, a digit 3."""
    c = text[at : at + 1] if at >= 0 else ""
    return 0 if not c or c.isspace() else 3 if c.isdigit() else 2 if c.isalpha() else 1


def _around(text: str, start: int, end: int) -> list[int]:
    before = text[max(0, start - 12) : start]
    return [_side(text, start - 1), _side(text, end), bool(_CUES.search(before)), bool(_OTHER_CUES.search(before))]


def _spoken_emails(text: str) -> Iterator[tuple[Span, list[int]]]:
    free = 0
    for at in _AT.finditer(text):
        start = at.start()
        while start > free and at.start() - start < 64 and text[start - 1] in _LOCAL:
            start -= 1
        free = at.end()
        domain = _SPOKEN_DOMAIN.match(text, at.end())
        if domain and start < at.start():
            name, sign, host = text[start : at.start()], at[0].strip(), domain[0].lower()
            last = re.split(r"[^a-z0-9]+", host)[-1]
            form = [len(name), any(c.isdigit() for c in name), sum(c in "._-" for c in name), 0 if sign == "@" else 1 if len(sign) > 2 else 2]
            form += [" dot " in host, "dot]" in host or "dot)" in host, host.count("."), len(last), len(host)]
            yield (start, 0, domain.end()), [0, *form, *[0] * 11, *_around(text, start, domain.end())]


def _number_parts(text: str, run: re.Match) -> Iterator[tuple[Span, list[int]]]:
    """Every stretch of whole digit groups within a row of digits that is as long as a number may be."""
    groups = [(run.start() + m.start(), run.start() + m.end()) for m in _DIGITS.finditer(run[0])]
    for i, (start, _) in enumerate(groups):
        n, gaps = 0, ""
        for j in range(i, min(len(groups), i + _MOST_GROUPS)):
            if j > i:
                gap = text[groups[j - 1][1] : groups[j][0]]
                if len(gap) > 2:
                    break
                gaps += gap
            n += groups[j][1] - groups[j][0]
            if n > 19:
                break
            if n < 4:
                continue
            end, sizes = groups[j][1], [b - a for a, b in groups[i : j + 1]]
            opened = start - 1 if text[start - 1 : start] == "(" and ")" in gaps else start
            begin = opened - 1 if opened and text[opened - 1] == "+" else opened
            quad = gaps == "..." and _is_ip(text[start:end].split("."))
            digits = _only_digits(text[start:end]) if n >= 12 else ""
            form = [n, min(len(sizes), 63), sizes[0], sizes[-1], max(sizes), min(sizes), gaps.count(" "), gaps.count("-"), gaps.count(".")]
            form += [gaps.count("("), gaps.count(")"), begin < opened, opened < start, bool(digits) and _luhn(digits), int(text[start])]
            # How firmly the stretch hangs together with the digits beside it.
            left = text[groups[i - 1][1] : begin] if i else "  "
            right = text[end : groups[j + 1][0]] if j + 1 < len(groups) else "  "
            beside = [0 if i == 0 else 1 if left == " " else 2, 0 if j + 1 == len(groups) else 1 if right == " " else 2]
            beside += [min(groups[i - 1][1] - groups[i - 1][0], 20) if i else 0, min(groups[j + 1][1] - groups[j + 1][0], 20) if j + 1 < len(groups) else 0]
            features = [*form, *beside, text[end : end + 1] == ")", *_around(text, begin, end)]
            if quad:
                yield (start, 1, end), [1, *features]
            if digits:
                yield (start, 2, end), [2, *features]
            if 7 <= n <= 15:
                yield (begin, 3, end), [3, *features]


def _proposals(text: str, numbers: list[re.Match]) -> Iterator[tuple[Span, list[int]]]:
    yield from _spoken_emails(text)
    for run in numbers:
        yield from _number_parts(text, run)


def _table(features: list[list[int]]) -> np.ndarray:
    width = max(map(len, features))
    return np.minimum(np.array([f + [0] * (width - len(f)) for f in features], np.int64), 63)


def _invented(kind: int, rng: random.Random) -> str:
    """A made-up value of a kind, as people write them."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    if kind == 0:
        name = letters(rng.randint(3, 9)) + rng.choice(["", "." + letters(5), number(2), "_" + letters(3)])
        at, dot = rng.choice([(" at ", " dot "), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" [at] ", "."), ("(at)", "."), ("@", " dot ")])
        return name + at + letters(rng.randint(3, 9)) + dot + rng.choice(["com", "org", "net", "de", "fr", "es", "example"])
    if kind == 1:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        digits = rng.choice("3456") + number(rng.choice([14, 14, 14, 13]))
        digits += next(d for d in "0123456789" if _luhn(digits + d))
        return rng.choice([digits, digits, " ".join(digits[i : i + 4] for i in range(0, len(digits), 4)), "-".join(digits[i : i + 4] for i in range(0, len(digits), 4))])
    area, middle, last = number(3), number(3), number(4)
    local = rng.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"({area}) {middle} {last}"])
    return rng.choice([f"+{rng.randint(1, 99)} {local}"] * 3 + [local, f"+{rng.randint(30, 49)} {number(3)} {number(7)}", f"+{rng.randint(30, 49)}{number(10)}"])


def _harmless(rng: random.Random) -> str:
    """A number or phrase that is no personal data."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    year, month, day = rng.randint(1900, 2030), rng.randint(1, 12), rng.randint(1, 28)
    bad = number(16)
    return rng.choice(
        [
            f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + 3}", f"{year} {year + 1} {year + 2}", number(rng.randint(5, 11)),
            bad if not _luhn(bad) else "0" + number(3), f"{number(1)}.{number(1)}.{number(1)}", f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"{number(3)}.{number(3)}.{number(3)}",
            " ".join(str(i) for i in range(day, day + 9)), f"{number(2)} {number(3)} {number(3)}", f"look at page.{rng.choice(['com', 'html', 'the'])}", "meet at the dot and", f"{number(3)}-{number(4)}",
        ]
    )


def _passages(texts: list[str], n: int, seed: int) -> Iterator[tuple[str, set[Span]]]:
    """Passages with invented values at known places."""
    rng = random.Random(seed)
    for _ in range(n):
        text = rng.choice(texts)
        at = rng.randrange(len(text) + 1)
        made, places = text[max(0, at - 30) : at].rpartition(" ")[0] + " ", set()
        for _ in range(rng.choice([1, 1, 2, 3])):
            if rng.random() < 0.5:
                kind = rng.randrange(4)
                made += rng.choice(["", "", "", "", "call ", "card ", "IP ", "mail "])
                value = _invented(kind, rng)
                places.add((len(made), kind, len(made) + len(value)))
            else:
                made += rng.choice(["", "", "", "order ", "No. ", "on "])
                value = _harmless(rng)
            made += value + rng.choice([" ", " ", " ", ", ", ". "])
        yield made + text[at : at + 30].partition(" ")[2], places


class SpanModel:
    """Judges proposals; ``thresholds`` holds the least chance for each kind."""

    def __init__(self, texts: list[str]):
        texts = [t for t in texts if t] or [""]
        rows, labels = self._examples(texts, LEARNT_PASSAGES, 1)
        self.trees = BoostedTrees().fit(rows, labels)
        rows, labels = self._examples(texts, LEARNT_PASSAGES // 2, 2)
        self.thresholds = np.array([self._threshold(self.trees.predict(rows[rows[:, 0] == k]), labels[rows[:, 0] == k]) for k in range(len(KINDS))])

    @staticmethod
    def _examples(texts: list[str], n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        found = [(features, span in places) for text, places in _passages(texts, n, seed) for span, features in _proposals(text, list(_NUMBERS.finditer(text)))]
        return _table([f for f, _ in found]), np.array([right for _, right in found], float)

    @staticmethod
    def _threshold(chances: np.ndarray, right: np.ndarray) -> float:
        order = np.argsort(-chances, kind="stable")
        share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(share >= PRECISION)
        return max(0.5, float(chances[order][good[-1]])) if len(good) else 2.0

    def _likely(self, text: str, numbers: list[re.Match]) -> Iterator[tuple[float, Span]]:
        spans, features = [], []

        def judged() -> Iterator[tuple[float, Span]]:
            rows = _table(features)
            chances = self.trees.predict(rows)
            for i in np.flatnonzero(chances >= self.thresholds[rows[:, 0]]):
                yield -float(chances[i]), spans[i]

        for span, form in _proposals(text, numbers):
            spans.append(span)
            features.append(form)
            if len(spans) == _AT_ONCE:
                yield from judged()
                spans, features = [], []
        if spans:
            yield from judged()

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """(start, kind, end, plain) of all personal data, sorted; added spans overlap no other."""
        numbers = list(_NUMBERS.finditer(text))
        plain = plain_spans(text, numbers)
        taken: list[tuple[int, int]] = []
        for start, _, end in plain:
            if taken and start < taken[-1][1]:
                taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
            else:
                taken.append((start, end))
        added = []
        for _, (start, kind, end) in sorted(self._likely(text, numbers)):
            at = bisect_left(taken, (end, 0))
            if at == 0 or taken[at - 1][1] <= start:
                insort(taken, (start, end))
                added.append((start, kind, end, False))
        return sorted([(*span, True) for span in plain] + added)


def fitted(documents: DataFrame) -> SpanModel:
    """A model that learnt in passages of up to SAMPLE_TEXTS rows of ``documents`` (text)."""
    text = F.col("text").cast("string")
    middle = F.greatest(F.lit(1), F.floor(F.length(text) / 2) - PASSAGE // 2).cast("int")
    rows = documents.select(F.substr(text, middle, F.lit(PASSAGE)).alias("text")).limit(SAMPLE_TEXTS).collect()
    return SpanModel([r["text"] for r in rows])


def private_spans(documents: DataFrame, model: SpanModel, redact: bool = False) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, and spans (kind, start, end, plain) in order.

    Places count code points; ``end`` is exclusive.  With ``redact`` there is also
    ``redacted``, the text with ``<kind>`` in place of each span.  Null text counts
    as empty and has no spans.  Repeated rows are all returned; other columns are
    ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = shared.value.spans(text)
                found.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in spans])
                if redact:
                    parts, at = [], 0
                    for a, k, b, _ in spans:
                        if b > at:
                            parts += [text[at:a], f"<{KINDS[k]}>"] if a >= at else []
                            at = b
                    texts.append("".join(parts) + text[at:])
            columns = [batch.column("doc_id"), pa.array(found, kind_type)] + [pa.array(texts, pa.string())] * redact
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans"] + ["redacted"] * redact)

    schema = "doc_id long, spans array<struct<kind string, start long, end long, plain boolean>>" + ", redacted string" * redact
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(find, schema)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts and places."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = private_spans(documents, fitted(documents))
    plain = F.filter("spans", lambda s: s["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.plain AND s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"))
