"""A quality classifier made of readable rules over simple statistics of a text.

Small decision trees are grown on labelled documents, each on other rows and
other statistics.  Every path from a root is a rule, a conjunction such as
``upper > 0.41 and words > 12``.  A logistic regression with an absolute-value
penalty (lasso) gives few of them a weight.  These are compiled into one Spark
column expression, so scoring costs no more than the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm.columns import fold, row_slices, text_buffer
from promosift.llm.shingles import mix, word_hashes
from promosift.session import ship_package, table

SAMPLE_DOCS = 5_000  # documents of each label that the rules are learned from, at most
TREES = 40
DEPTH = 3
CUTS = 32  # thresholds tried for each statistic
LEAST_SHARE = 0.002  # of the sample's weight on either side of a split
PENALTY = 2e-4
GOOD_SCORE = 0.7

# Kinds of bytes that are counted.
_KINDS = ("control", "lower", "upper", "digit", "space", "line", "mark", "symbol", "letter", "rest")
STATISTICS = {
    "chars": "characters", "words": "words", "word_length": "characters a word", "upper": "share of capitals among ASCII letters",
    "digits": "digits a character", "marks": "punctuation marks a word", "symbols": "other symbols a word",
    "lines": "line breaks a word", "accents": "share of non-ASCII characters", "distinct": "share of words that are new in the text",
    "same": "share of words equal to the one before",
}


def _byte_kinds() -> np.ndarray:
    out = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        kind = ("rest" if 0x80 <= b < 0xC0 else "letter" if b >= 0xC0 else "line" if c == "\n" else "space" if c.isspace()
                else "digit" if c.isdigit() else "upper" if c.isupper() else "lower" if c.islower()
                else "mark" if c in ".,;:!?'\"()-" else "symbol" if c.isprintable() else "control")
        out[b] = _KINDS.index(kind)
    return out


_KIND_OF = _byte_kinds()


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Each of ``STATISTICS`` for every text of an Arrow column; all 0 for null and empty texts."""
    out = []
    for a, b in row_slices(column):
        data, offsets = text_buffer(column[a:b])
        n = b - a
        doc = np.repeat(np.arange(n), np.diff(offsets))
        counts = np.bincount(doc * len(_KINDS) + _KIND_OF[data], minlength=n * len(_KINDS)).reshape(n, -1)
        of = dict(zip(_KINDS, counts.T))
        hashes, at = word_hashes(data, offsets)
        word_doc = np.repeat(np.arange(n), np.diff(at))
        _, first = np.unique(hashes ^ mix(word_doc.astype(np.uint64) + np.uint64(1)), return_index=True)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (word_doc[1:] == word_doc[:-1]))
        chars, words = counts.sum(axis=1) - of["rest"], np.diff(at)
        a_char, a_word = np.maximum(chars, 1), np.maximum(words, 1)
        out.append(np.stack([
            chars, words, (chars - of["space"] - of["line"]) / a_word, of["upper"] / np.maximum(of["upper"] + of["lower"], 1),
            of["digit"] / a_char, of["mark"] / a_word, of["symbol"] / a_word, of["line"] / a_word, of["letter"] / a_char,
            np.bincount(word_doc[first], minlength=n) / a_word, np.bincount(word_doc[again], minlength=n) / a_word]))
    values = np.concatenate([np.zeros((len(STATISTICS), 0)), *out], axis=1)
    return dict(zip(STATISTICS, values))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of every row of ``docs``."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | text_statistics(batch.column("text")))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QualityRules:
    """Weights of rules, each a condition in SQL over ``STATISTICS``."""

    weights: dict[str, float]
    bias: float

    def score(self) -> Column:
        """The chance that a document is good, as a column over its statistics."""
        hits = [F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, hits, F.lit(self.bias))))


def _best_split(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray], features: np.ndarray):
    """The (feature, threshold) that leaves the labels least mixed, or None."""
    best, least = None, LEAST_SHARE * weight.sum()
    total, good = weight.sum(), (weight * y).sum()
    gain = good * good / total + 1e-9 * total
    for f in features:
        place = np.searchsorted(cuts[f], x[:, f])  # values up to cuts[f][k] have a place of at most k
        left = np.cumsum(np.bincount(place, weight, len(cuts[f]) + 1))[:-1]
        left_good = np.cumsum(np.bincount(place, weight * y, len(cuts[f]) + 1))[:-1]
        use = (left > least) & (total - left > least)
        if use.any():
            value = np.where(use, left_good ** 2 / np.maximum(left, 1e-12) + (good - left_good) ** 2 / np.maximum(total - left, 1e-12), -np.inf)
            if value.max() > gain:
                gain, best = value.max(), (f, cuts[f][np.argmax(value)])
    return best


def _paths(x, y, weight, cuts, rng, rows, rule=(), depth=DEPTH) -> set[tuple]:
    """The rules of a tree grown on ``rows``: tuples of (feature, above, threshold)."""
    features = rng.permutation(x.shape[1])[:max(2, x.shape[1] // 2)]
    split = _best_split(x[rows], y[rows], weight[rows], cuts, features) if depth and len(rows) > 1 else None
    if split is None:
        return set()
    found = set()
    for above in (False, True):
        own = (*rule, (int(split[0]), above, float(split[1])))
        side = rows[(x[rows, split[0]] > split[1]) == above]
        found |= {own} | _paths(x, y, weight, cuts, rng, side, own, depth - 1)
    return found


def _lasso(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 3_000) -> tuple[np.ndarray, float]:
    """Logistic weights with a penalty on their absolute size, by accelerated proximal steps; the bias is free."""
    weight = weight / weight.sum()
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 / np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1]
    penalty = np.append(np.full(x.shape[1] - 1, PENALTY), 0) * rate
    w = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (weight * (chance - y)))
        new = np.sign(new) * np.maximum(np.abs(new) - penalty, 0)
        if (new - w) @ (ahead - new) > 0:  # it went too far: start over from here
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - w)
        moved, w, pace = np.abs(new - w).max(), new, faster
        if moved < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_rules(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> QualityRules:
    """Rules learned from rows of statistics, their labels (1: good) and weights.

    If the rows hold one label only, every text scores that label's side; without
    rows every text scores 0.5.
    """
    if not len(good) or good.min() == good.max():
        return QualityRules({}, 0.0 if not len(good) else 4.0 if good[0] else -4.0)
    rng = np.random.default_rng(7)
    cuts = []
    for values in x.T:
        known = np.unique(values)
        middle = (known[1:] + known[:-1]) / 2
        cuts.append(middle[np.unique(np.linspace(0, len(middle) - 1, CUTS).astype(int))] if len(middle) else known)
    cuts = [np.unique(np.concatenate([c, np.quantile(v, np.linspace(0.02, 0.98, CUTS))])) for c, v in zip(cuts, x.T)]
    rules = set()
    for _ in range(TREES):
        rows = np.flatnonzero(rng.random(len(good)) < 0.5)
        rules |= _paths(x, good, weight, cuts, rng, rows) if len(rows) else set()
    rules = sorted(rules)
    hits = np.ones((len(good), len(rules)), bool)
    for k, rule in enumerate(rules):
        for f, above, cut in rule:
            hits[:, k] &= (x[:, f] > cut) == above
    _, distinct = np.unique(np.packbits(hits, axis=0), axis=1, return_index=True)
    weights, bias = _lasso(hits[:, distinct].astype(float), good, weight)
    names = [*STATISTICS]
    text = lambda rule: " and ".join(f"{names[f]} {'>' if above else '<='} {cut!r}D" for f, above, cut in rule)
    return QualityRules({text(rules[k]): float(w) for k, w in zip(distinct, weights) if w}, bias)


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = SAMPLE_DOCS) -> QualityRules:
    """Rules learned from a bounded sample of the labelled rows of ``docs``.

    ``labels`` has doc_id and quality (1: good, 0: not, or null); a document with
    several labels is good only if all say so.  Rows are weighted so that each
    label counts as often as among all labelled documents.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = docs.select("doc_id").join(known, "doc_id").select("doc_id", "quality")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    x, good, weight = [], [], []
    for label, n in labelled.groupBy("quality").count().where("quality in (0, 1)").orderBy("quality").collect():
        ids = labelled.where(F.col("quality") == label).select("doc_id").distinct().orderBy(order, "doc_id").limit(docs_per_label)
        sample = with_statistics(docs.join(F.broadcast(ids), "doc_id", "left_semi")).drop("doc_id")
        rows = np.array(sample.orderBy(*STATISTICS).limit(2 * docs_per_label).collect()).reshape(-1, len(STATISTICS))
        x.append(rows)
        good.append(np.full(len(rows), float(label)))
        weight.append(np.full(len(rows), n / max(1, len(rows))))
    return fit_rules(*(np.concatenate(v) if v else np.zeros((0, len(STATISTICS))) for v in (x, good, weight)))


def score_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """doc_id with ``score`` (0 to 1), ``predicted`` (1 from ``GOOD_SCORE`` on) and the
    ``STATISTICS`` of every row of ``docs``.

    Null and empty texts have all statistics 0 and are scored by the same rules.
    Whole texts count, however long.  Repeated rows give repeated results, an
    empty table an empty one; columns besides doc_id and text are ignored.
    """
    return with_statistics(docs).withColumn("score", rules.score()).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def documents_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document of ``root``, learned from three of four folds."""
    docs = table(spark, root, "documents")
    rules = train(docs.where(fold("doc_id", 4) != 2), table(spark, root, "labels"))
    return score_quality(docs, rules).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
