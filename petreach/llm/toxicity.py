"""Toxic documents, found by a string-kernel support vector machine.

Words are compared by the three-letter subsequences they share, gaps allowed:
each subsequence counts less the wider it is stretched.  An insult with
letters put between or punctuation strewn in keeps most of its subsequences.
The machine learns from a bounded sample of labelled texts, sentence by
sentence: a sentence of a toxic text bears the label through its words that
toxic texts have and clean ones lack.  It sees each word through its kernel
values with a few landmark words (the Nystroem method).  Because the kernel is
a product of subsequence counts, the trained machine folds into one weight per
subsequence, so scoring a word is a few table look-ups.

A document's score comes from its words' margins by logistic regression,
fitted on sampled texts that the machine has not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts of each class, at most, from which a model is fitted.
SAMPLE_PER_CLASS = 4000
LANDMARKS = 256
#: Clean words to which the machine is fitted, and as many again that it first got wrong or nearly so.
_PLAIN = 5000
#: How much more all clean words weigh together than all telling ones.
_CARE = 8
_SPAN = 6
_DECAY = 0.6
_LETTERS = 64
_STEPS = [(a, b, _DECAY ** (b - 2)) for b in range(2, _SPAN) for a in range(1, b)]
_SPACED = re.compile(r"(?<!\S)(?:\w[\s.*_-]{1,3}){3,}\w(?!\S)")
_NOT_LETTERS = re.compile(r"[\W_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+\s*")
#: Words whose margins are remembered in a task before starting anew.
_REMEMBERED = 200_000
#: Words whose subsequences are in memory together.
_WORDS_AT_ONCE = 4000


class ToxicityModel(NamedTuple):
    """A weight per subsequence, the offset of the margin, and the document-level regression."""

    weights: np.ndarray
    offset: float
    document: np.ndarray


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, with letters that stand apart joined."""
    lowered = text.lower()
    words = set(lowered.split())
    words.update(_NOT_LETTERS.sub("", run) for run in _SPACED.findall(lowered))
    return words


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words in one array, 0 at both ends of each, and the words' bounds."""
    bare = ["\0" + _NOT_LETTERS.sub("", w) + "\0" for w in words]
    points = np.frombuffer("".join(bare).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(w) for w in bare])))
    return np.where(points > 0, points % (_LETTERS - 1) + 1, 0).astype(np.int64), bounds


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, value) entries; a word's values have about unit length together."""
    codes, bounds = _codes(words)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    parts = []
    for a, b, value in _STEPS:
        whole = owner[: len(owner) - b] == owner[b:] if len(owner) > b else np.zeros(0, bool)
        at = np.flatnonzero(whole)
        parts.append((owner[at], (codes[at] * _LETTERS + codes[at + a]) * _LETTERS + codes[at + b], np.full(len(at), value)))
    word, sub, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    norm = np.sqrt(np.bincount(word, value**2, len(words))) if len(word) else np.ones(len(words))
    return word, sub, value / norm[word]


def margins(weights: np.ndarray, offset: float, words: list[str]) -> np.ndarray:
    """Signed distance of each word from the machine's border."""
    out = np.full(len(words), offset)
    for at in range(0, len(words), _WORDS_AT_ONCE):
        part = words[at : at + _WORDS_AT_ONCE]
        word, sub, value = _subsequences(part)
        out[at : at + len(part)] += np.bincount(word, weights[sub] * value, len(part))
    return out


def _kernel_machine(positive: Counter, negative: Counter) -> tuple[np.ndarray, float]:
    """A squared-hinge machine over Nystroem features, folded into subsequence weights."""
    words = [*positive, *negative]
    sign = np.array([1.0] * len(positive) + [-1.0] * len(negative))
    cost = np.array([*positive.values(), *negative.values()], dtype=float)
    cost = np.sqrt(np.minimum(cost, 100))
    cost[sign < 0] *= cost[sign > 0].sum() / cost[sign < 0].sum() * _CARE
    half = LANDMARKS // 2
    landmarks = [w for w, _ in positive.most_common(half)] + [w for w, _ in negative.most_common(LANDMARKS - half)]
    word, sub, value = _subsequences(landmarks)
    # Only subsequences of landmarks bear on any kernel value, so the others need no column.
    known, column = np.unique(sub, return_inverse=True)
    base = np.zeros((len(landmarks), len(known)), dtype=np.float32)
    np.add.at(base, (word, column), value)
    size, vectors = np.linalg.eigh((base @ base.T).astype(float))
    keep = size > 1e-6 * size.max()
    root = vectors[:, keep] / np.sqrt(size[keep])
    folded = (base.T @ root).astype(np.float32)
    place = np.full(_LETTERS**3, -1)
    place[known] = np.arange(len(known))
    features = np.zeros((len(words), folded.shape[1] + 1))
    features[:, -1] = 1
    for at in range(0, len(words), 200):
        word, sub, value = _subsequences(words[at : at + 200])
        shared = place[sub] >= 0
        word, sub, value = word[shared], sub[shared], value[shared]
        order = np.argsort(word, kind="stable")
        word, rows = word[order], folded[place[sub[order]]] * value[order, None]
        if len(word):
            opening = np.flatnonzero(np.diff(word, prepend=-1))
            features[at + word[opening], :-1] = np.add.reduceat(rows, opening)
    beta = np.zeros(features.shape[1])
    ridge = np.eye(len(beta)) * 0.5
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = sign * (features @ beta) < 1
        x = features[inside] * cost[inside, None]
        new = np.linalg.solve(x.T @ features[inside] + ridge, x.T @ sign[inside])
        done = np.allclose(new, beta, atol=1e-6)
        beta = new
        if done:
            break
    weights = np.zeros(_LETTERS**3, dtype=np.float32)
    weights[known] = folded @ beta[:-1].astype(np.float32)
    return weights, float(beta[-1])


def _telling_words(texts: list[str], toxic: np.ndarray) -> tuple[Counter, Counter]:
    """Words with their counts of texts: those of toxic sentences that clean ones lack, and clean ones."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        found = set().union(*(words_of(sentence) for sentence in _SENTENCE_END.split(text)))
        (bad if label else good).update({_NOT_LETTERS.sub("", w) for w in found} - {""})
    scale = max(1, len(toxic) - toxic.sum()) / max(1, toxic.sum())
    telling = Counter({w: n for w, n in bad.items() if n >= 3 and n * scale >= 12 * (good[w] + 0.5)})
    plain = Counter({w: n for w, n in good.most_common() if w not in telling})
    return telling, plain


def _with_disguises(words: Counter) -> Counter:
    """``words`` and, for the most telling ones, spellings with a letter put in."""
    out = Counter(words)
    for word, n in words.most_common(150):
        for at in range(1, len(word)):
            out.setdefault(word[:at] + chr(97 + (7 * at + ord(word[0]) + len(word)) % 26) + word[at:], max(1, n // 10))
    return out


def _document_values(found: np.ndarray) -> list[float]:
    """What the document-level regression sees of the margins of a text's words."""
    size = len(found)
    most = float(found.max()) if size else -1.0
    dense = math.log((float(np.minimum(np.maximum(found, 0), 1).sum()) + 0.2) / (size + 40))
    many = math.log((int((found > 0).sum()) + 0.2) / (size + 40))
    return [1.0, max(-1.0, min(1.0, most)), dense - math.log(0.2 / 40), many - math.log(0.2 / 40)]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = x.T * (weight * p * (1 - p))
        step = np.linalg.solve(curve @ x + 0.1 * np.eye(len(beta)), x.T @ (weight * (y - p)) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def fit(texts: list[str], toxic: list[int], share: float = 0.5) -> ToxicityModel:
    """A model from labelled texts; ``share`` is how common toxic texts are where it will be used."""
    labels = np.array(toxic, dtype=float)
    learn = np.arange(len(texts)) % 3 != 0
    telling, plain = _telling_words([t for t, k in zip(texts, learn, strict=True) if k], labels[learn])
    if not telling or not plain or len(set(labels[~learn])) < 2:
        return ToxicityModel(np.zeros(_LETTERS**3, np.float32), -1.0, np.array([math.log(max(share, 1e-3) / max(1 - share, 1e-3)), 0, 0, 0]))
    disguised = _with_disguises(telling)
    ordinary = Counter({w: n for w, n in plain.most_common(_PLAIN) if w not in disguised})
    weights, offset = _kernel_machine(disguised, ordinary)
    others = [w for w in plain if w not in disguised and w not in ordinary]
    hard = np.argsort(-margins(weights, offset, others), kind="stable")[:_PLAIN]
    weights, offset = _kernel_machine(disguised, ordinary + Counter({others[i]: plain[others[i]] for i in hard}))
    x = np.array([_document_values(margins(weights, offset, sorted(words_of(t)))) for t, k in zip(texts, learn, strict=True) if not k])
    y = labels[~learn]
    weight = np.where(y > 0, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    return ToxicityModel(weights, offset, _logistic(x, y, weight))


def scores(model: ToxicityModel, texts: Iterable[str | None], known: dict[str, float]) -> list[float]:
    """Each text's probability of being toxic; ``known`` keeps word margins between calls."""
    out: list[float] = []
    part: list[set[str]] = []
    size = 0
    for text in texts:
        part.append(words_of(text or ""))
        size += len(part[-1])
        if size >= _REMEMBERED // 4:
            out += _part_scores(model, part, known)
            part, size = [], 0
    return out + _part_scores(model, part, known)


def _part_scores(model: ToxicityModel, part: list[set[str]], known: dict[str, float]) -> list[float]:
    if len(known) > _REMEMBERED:
        known.clear()
    new = [w for w in set().union(*part) if w not in known]
    known.update(zip(new, margins(model.weights, model.offset, new).tolist(), strict=True))
    values = np.array([_document_values(np.fromiter(map(known.__getitem__, words), float, len(words))) for words in part]).reshape(-1, 4)
    return (1 / (1 + np.exp(-np.clip(values @ model.document, -30, 30)))).tolist()


def fit_on(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model from at most ``per_class`` labelled texts of each class, drawn by a hash of doc_id.

    ``labels`` has (doc_id, toxic); rows without label or text are left out.
    """
    labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").filter("text IS NOT NULL").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].tolist(), counts.get(1, 0) / max(1, sum(counts.values())))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text); null and empty texts get the lowest evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": scores(shared.value, frame["text"], known)})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that a model fitted on ``labels`` finds clean, all columns kept."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_on(documents, labels))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = scores(shared.value, batch.column("text").to_pylist(), known)
            yield batch.filter(pa.array([s < 0.5 for s in found], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of the ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    return with_toxicity(documents, fit_on(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
