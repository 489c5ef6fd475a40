"""A small statistical entity tagger, trained with Spark and run per worker.

The model backend of entity tagging takes any loader that returns a callable
``texts -> [[(text, label), ...], ...]``.  This module provides one such
model so the backend can run without an external model library:

* Training (a Spark job): posts tagged by the dictionary tagger supply, for
  every word, how often it begins an entity of each label (``B-label``),
  continues one (``I-label``) or occurs in a capitalised span outside any
  entity (``O``).  The counts are aggregated per word (map-side combined)
  and written as a small Parquet table.
* Tagging (inside an iterator pandas UDF): candidate spans are runs of
  capitalised words; each span's words get the tag sequence with the
  highest summed log-probability in which ``I-label`` only follows
  ``B-label`` or ``I-label`` of the same label (a small dynamic program),
  and every ``B`` / ``I`` run becomes one entity.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosift.session import collect_bounded

OUTSIDE = "O"
MAX_FEATURES = 1_000_000
# A run of capitalised words (a word may start with a digit after the first),
# optionally joined by '&'; a full stop belongs to a word only when more
# word characters follow it.
_WORD_TAIL = r"[\w&'-]*(?:\.[\w&'-]+)*"
SPAN = rf"[A-Z]{_WORD_TAIL}(?:[ ]+(?:&[ ]+)?[A-Z0-9]{_WORD_TAIL})*"
_SPAN_RE = re.compile(SPAN)
# The same pattern for the JVM engine, whose \w is ASCII unless (?U) is set.
SPAN_JVM = "(?U)" + SPAN


def train_counts(tagged: DataFrame, text: str = "text", entities: str = "entities",
                 min_count: int = 1) -> DataFrame:
    """Per word and tag (``B-label``, ``I-label`` or ``O``): occurrences.

    ``tagged`` holds a text column and its entity array.  Output columns:
    ``word``, ``label`` (the tag), ``n``.
    """
    words = tagged.select(F.explode(entities).alias("e")).select(
        F.posexplode(F.split(F.col("e.text"), " +")).alias("pos", "word"), F.col("e.label").alias("entity")
    )
    inside = (
        words.select("word", F.concat(F.when(F.col("pos") == 0, "B-").otherwise("I-"), "entity").alias("label"))
        .groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))
    )
    in_spans = (
        tagged.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(SPAN_JVM), 0)).alias("span"))
        .select(F.explode(F.split("span", " +")).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    )
    in_any = inside.groupBy("word").agg(F.sum("n").alias("tagged"))
    outside = (
        in_spans.join(in_any, "word", "left")
        .select("word", F.lit(OUTSIDE).alias("label"),
                (F.col("total") - F.coalesce("tagged", F.lit(0))).alias("n"))
        .where(F.col("n") > 0)
    )
    counts = inside.unionByName(outside)
    keep = counts.groupBy("word").agg(F.sum("n").alias("seen")).where(F.col("seen") >= min_count)
    return counts.join(keep.select("word"), "word", "left_semi")


_WORDS = re.compile(r"\S+")


class SpanModel:
    """Tag the words of capitalised spans with B/I/O tags and read off entities."""

    def __init__(self, counts: dict[str, dict[str, int]], alpha: float = 0.5):
        self.counts = counts
        labels = sorted({t[2:] for by in counts.values() for t in by if t != OUTSIDE})
        self.tags = [OUTSIDE] + [f"{p}-{lab}" for lab in labels for p in ("B", "I")]
        self.alpha = alpha

    def _score(self, word: str, tag: str) -> float:
        by = self.counts.get(word)
        if by is None:
            return 0.0
        return math.log((by.get(tag, 0) + self.alpha) / (sum(by.values()) + self.alpha * len(self.tags)))

    @staticmethod
    def _allowed(prev: str | None, tag: str) -> bool:
        if not tag.startswith("I-"):
            return True
        return prev is not None and prev != OUTSIDE and prev[2:] == tag[2:]

    def _decode(self, words: list[str]) -> list[str]:
        best = {t: (self._score(words[0], t), [t]) for t in self.tags if self._allowed(None, t)}
        for w in words[1:]:
            step = {}
            for t in self.tags:
                options = [(s, path) for p, (s, path) in best.items() if self._allowed(p, t)]
                if options:
                    s, path = max(options, key=lambda o: o[0])
                    step[t] = (s + self._score(w, t), path + [t])
            best = step
        return max(best.values(), key=lambda o: o[0])[1]

    def __call__(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        out = []
        for text in texts:
            ents = []
            for m in _SPAN_RE.finditer(text):
                spans = [(w.start() + m.start(), w.end() + m.start(), w.group(0))
                         for w in _WORDS.finditer(m.group(0))]
                if not any(word in self.counts for _, _, word in spans):
                    continue
                start = label = None
                tags = self._decode([w for _, _, w in spans])
                for k, tag in enumerate(tags + [OUTSIDE]):
                    if start is not None and not tag.startswith("I-"):
                        ents.append((text[start:spans[k - 1][1]], label))
                        start = None
                    if tag.startswith("B-"):
                        start, label = spans[k][0], tag[2:]
            out.append(ents)
        return out


def span_model_loader(path: str):
    """A loader for the model table at ``path``; it runs once per Python worker."""

    def load() -> SpanModel:
        import pyarrow.parquet as pq

        from promosift.sources.archive import filesystem

        fsys, local = filesystem(path)
        table = pq.read_table(local, filesystem=fsys)
        counts: dict[str, dict[str, int]] = {}
        for word, label, n in zip(*(table.column(c).to_pylist() for c in ("word", "label", "n"))):
            counts.setdefault(word, {})[label] = int(n)
        return SpanModel(counts)

    return load


# Runs of ASCII letters, ASCII digits and non-ASCII characters.
_TOKEN = re.compile("[A-Za-z0-9\u0080-\U0010ffff]+")


class FeatureModel:
    """A pretrained tagger that labels tokens from left to right.

    Each token's features are itself, its neighbours and the label before it;
    the label with the highest summed weight wins, the earlier one on ties.
    """

    LABELS = (OUTSIDE, "ORG", "PRODUCT", "WORK_OF_ART", "PERSON")

    def __init__(self, weights: dict[str, tuple[int, ...]]):
        self.weights = weights

    def _label(self, features: tuple[str, ...]) -> str:
        found = [self.weights[f] for f in features if f in self.weights]
        scores = [0, *map(sum, zip(*found))]
        return self.LABELS[scores.index(max(scores))]

    def _entities(self, text: str) -> list[tuple[str, str]]:
        spans = [m.span() for m in _TOKEN.finditer(text)]
        words = ["", *(text[a:b] for a, b in spans), ""]
        runs, last = [], OUTSIDE
        for k, (start, stop) in enumerate(spans, 1):
            label = self._label((f"w={words[k]}", f"b={words[k - 1]}", f"a={words[k + 1]}", f"l={last}"))
            if label != OUTSIDE:
                if label == last:
                    runs[-1][1] = stop
                else:
                    runs.append([start, stop, label])
            last = label
        return [(text[start:stop], label) for start, stop, label in runs]

    def __call__(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        return [self._entities(text) for text in texts]


def feature_model_loader(model: DataFrame):
    """A loader for a table of feature weights, sent once to every worker."""
    columns = [F.coalesce(F.sum(label.lower()), F.lit(0)) for label in FeatureModel.LABELS[1:]]
    rows = collect_bounded(model.groupBy("feature").agg(*columns), MAX_FEATURES, "entity model")
    shared = model.sparkSession.sparkContext.broadcast({row[0]: tuple(row[1:]) for row in rows})
    return lambda: FeatureModel(shared.value)
