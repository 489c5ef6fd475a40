"""Language identification with interpolated Kneser-Ney character models.

For every language a character model of order ``ORDER`` is estimated from a
bounded sample of labelled documents.  The models of all languages share one
sorted array of n-gram hashes per order, with a row of log-probabilities (one
per language) beside each hash; n-grams no language has seen fall back to the
next lower order through the context's back-off weights.  A text gets the
language with the lowest cross-entropy per character, and is *rejected* when
even that is far above what labelled texts of the language show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promosift.llm.columns import bounded_batches, fold, row_slices
from promosift.session import ship_package, table

ORDER = 4
DISCOUNT = 0.75
# The labelled sample: documents per language, and about how many characters they may have together.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 4_000_000
LEAST_DOCS = 8  # taken of a language whose texts are longer than that
# A text is rejected when its cross-entropy lies this many deviations above its language's.
REJECT_DEVIATIONS = 8.0
# Share of the sample that is kept from counting, to measure those deviations.
CALIBRATION_SHARE = 0.25
UNDETERMINED = "und"
# Bytes of text judged in one step, which takes about 150 times as much memory.
STEP_BYTES = 1 << 18

_GAP = ORDER - 1  # boundary symbols between texts, so that no n-gram spans two
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _letter_table() -> np.ndarray:
    """Lower-case letter of each code point below 65,536; 32 for everything else."""
    codes = np.full(1 << 16, 32, np.uint32)
    for c in range(1 << 16):
        if chr(c).isalpha():
            low = chr(c).lower()
            codes[c] = ord(low) if len(low) == 1 else c
    codes[0] = 0
    return codes


class Letters:
    """Texts as one array of lower-case letters, runs of other characters as one space."""

    table: np.ndarray | None = None

    def __init__(self, texts: list[str | None]):
        if Letters.table is None:
            Letters.table = _letter_table()
        texts = [(t or "").replace("\0", " ") for t in texts]
        gap = "\0" * _GAP
        points = np.frombuffer((gap + gap.join(texts)).encode("utf-32-le", "replace"), np.uint32)
        codes = Letters.table[np.minimum(points, 0xFFFF)]
        if (high := points > 0xFFFF).any():
            codes[high] = [c if chr(c).isalpha() else 32 for c in points[high].tolist()]
        keep = codes != 32
        keep[1:] |= (codes[:-1] != 32) & (codes[:-1] != 0)  # the first of a run of spaces, not at the start
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes + _GAP)
        before = np.concatenate([[0], np.cumsum(keep)])
        self.codes = codes[keep]
        self.starts, self.ends = before[ends - sizes], before[ends]


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of the ``n`` letters that end at each position from ``n - 1`` on."""
    h = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        h = (h + codes[k:len(codes) - n + 1 + k] + np.uint64(1)) * _MIX
        h ^= h >> np.uint64(29)
    return h


def _rows_of(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys`` and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharacterModels:
    """Kneser-Ney models of several languages over shared sorted hash arrays."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        grams = [self._count(samples[lang]) for lang in self.languages]
        size = len(self.languages)
        letters = np.unique(np.concatenate([g[0][1][:, -1] for g in grams])) if grams else np.zeros(0)
        self.unseen = np.full(size, -np.log(len(letters) + 1.0))  # a letter no sample has
        self.keys: list[np.ndarray] = []  # per order: sorted hashes
        self.logs: list[np.ndarray] = []  # per order: log-probability of each n-gram by language
        self.context_keys: list[np.ndarray] = []
        self.backoff: list[np.ndarray] = []  # log weight of the lower order after each context
        for n in range(1, ORDER + 1):
            union, index = np.unique(np.concatenate([g[n - 1][0] for g in grams]), return_index=True)
            rows = np.concatenate([g[n - 1][1] for g in grams])[index]
            contexts = self._hash_rows(rows[:, :-1])
            context_keys, where = np.unique(contexts, return_inverse=True)
            lower = np.exp(self._lower(rows, n)) if n > 1 else np.full((len(rows), size), np.exp(self.unseen))
            chance = np.zeros((len(union), size))
            weight = np.ones((len(context_keys), size))
            for k, g in enumerate(grams):
                count = np.zeros(len(union))
                count[np.searchsorted(union, g[n - 1][0])] = g[n - 1][2]
                total = np.bincount(where, count, len(context_keys))
                kinds = np.bincount(where, count > 0, len(context_keys))
                seen = total > 0
                weight[seen, k] = DISCOUNT * kinds[seen] / total[seen]
                chance[:, k] = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[where]
            chance += weight[where] * lower
            self.keys.append(union)
            self.logs.append(np.log(chance).astype(np.float32))
            self.context_keys.append(context_keys)
            self.backoff.append(np.log(weight).astype(np.float32))

    @staticmethod
    def _hash_rows(rows: np.ndarray) -> np.ndarray:
        h = np.zeros(len(rows), np.uint64)
        for k in range(rows.shape[1]):
            h = (h + rows[:, k] + np.uint64(1)) * _MIX
            h ^= h >> np.uint64(29)
        return h

    @classmethod
    def _count(cls, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per order: hashes, letters and counts.  The highest order holds occurrences,
        the lower ones the number of different letters seen before the n-gram."""
        codes = Letters(texts).codes
        rows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
        rows = rows[rows[:, -1] != 0]
        out = []
        for n in range(ORDER, 0, -1):
            keys, first, counts = np.unique(cls._hash_rows(rows), return_index=True, return_counts=True)
            out.append((keys, rows[first], counts.astype(float)))
            rows = rows[first][:, 1:]  # one row for each different longer n-gram
        return out[::-1]

    def _lower(self, rows: np.ndarray, n: int) -> np.ndarray:
        """Log-probability of each row's last letter given all but its first letter."""
        return self._score(lambda m, pick: self._hash_rows(rows[pick][:, n - m:]),
                           lambda m, pick: self._hash_rows(rows[pick][:, n - m:-1]), np.arange(len(rows)), n - 1)

    def _score(self, grams, contexts, pick: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.broadcast_to(self.unseen, (len(pick), len(self.languages)))
        at, found = _rows_of(self.keys[n - 1], grams(n, pick))
        out = self.logs[n - 1][at]
        if not found.all():
            missing = np.flatnonzero(~found)
            at, known = _rows_of(self.context_keys[n - 1], contexts(n, pick[missing]))
            out[missing] = np.where(known[:, None], self.backoff[n - 1][at], 0) + self._score(grams, contexts, pick[missing], n - 1)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: cross-entropy per letter for each language, its variance per
        letter, and the number of letters (spaces between words included)."""
        letters = Letters(texts)
        codes = letters.codes
        here = np.flatnonzero(codes != 0)
        here = here[here >= ORDER - 1]
        hashes = {n: gram_hashes(codes, n) for n in range(1, ORDER + 1)} if len(here) else {}

        def contexts(n: int, pick: np.ndarray) -> np.ndarray:
            return hashes[n - 1][pick - n + 1] if n > 1 else np.zeros(len(pick), np.uint64)

        logs = self._score(lambda n, pick: hashes[n][pick - n + 1], contexts, here, ORDER) if len(here) else np.zeros((0, len(self.languages)))
        sums = np.vstack([np.zeros((1, len(self.languages))), np.cumsum(logs, axis=0, dtype=float)])
        squares = np.vstack([np.zeros((1, len(self.languages))), np.cumsum(np.square(logs, dtype=float), axis=0)])
        a, b = np.searchsorted(here, letters.starts), np.searchsorted(here, letters.ends)
        n = np.maximum(b - a, 1)[:, None]
        mean = (sums[b] - sums[a]) / n
        return -mean, np.maximum((squares[b] - squares[a]) / n - mean ** 2, 0), b - a

    def calibrate(self, samples: dict[str, list[str]]) -> None:
        """Learn how cross-entropy varies among labelled texts of each language."""
        self.usual = np.zeros((3, len(self.languages)))
        for k, lang in enumerate(self.languages):
            entropy, spread, n = self.entropies(samples.get(lang) or [""])
            long = n >= min(100, n.max())
            self.usual[:, k] = entropy[long, k].mean(), entropy[long, k].var(), spread[long, k].mean()

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and rejection of each text."""
        entropy, _, n = self.entropies(texts)
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        # The chance of the language against the others, from up to 50 letters' evidence.
        odds = np.exp((entropy[rows, best][:, None] - entropy) * np.minimum(n, 50)[:, None])
        mean, var, per_letter = self.usual[:, best]
        limit = mean + REJECT_DEVIATIONS * np.sqrt(var + per_letter / np.maximum(n, 1))
        empty = n == 0
        names = np.array([*self.languages, UNDETERMINED], object)[np.where(empty, len(self.languages), best)]
        return names.tolist(), np.where(empty, 0.0, 1 / odds.sum(axis=1)), empty | (entropy[rows, best] > limit)


def labelled_sample(docs: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> dict[str, list[str]]:
    """About ``docs_per_language`` texts of each language, chosen by a hash of the id;
    fewer where they are so long that they exceed ``SAMPLE_CHARS`` together."""
    usable = docs.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.avg(F.length("text")).alias("chars")).collect()  # one row a language
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for r in sizes:
        wanted = min(docs_per_language, max(LEAST_DOCS, SAMPLE_CHARS / max(r["chars"], 1)))
        share = F.when(F.col("lang") == r["lang"], wanted / r["n"]).otherwise(share)
    samples: dict[str, list[str]] = {}
    for r in usable.where(place < share).select("lang", "text").orderBy("lang", "text").toLocalIterator():
        samples.setdefault(r.lang, []).append(r.text)
    return {lang: texts for lang, texts in samples.items() if any(c.isalpha() for t in texts for c in t)}


def train(docs: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> CharacterModels | None:
    """Models learned from the labelled rows of ``docs``; None when there are none."""
    samples = labelled_sample(docs, docs_per_language)
    if not samples:
        return None
    every = round(1 / CALIBRATION_SHARE)
    counted = {k: [t for i, t in enumerate(v) if i % every or len(v) < every] for k, v in samples.items()}
    models = CharacterModels(counted)
    models.calibrate({k: v[::every] for k, v in samples.items()})
    return models


def identify_language(docs: DataFrame, models: CharacterModels | None, text: str = "text",
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with lang_pred, score and rejected, and without its texts unless ``keep_text``.

    Texts that are null or have no letter are ``und`` with score 0, and are
    rejected.  Without models (no labelled text at all) every row is ``und``.
    Columns of ``docs`` with those three names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bounded_batches(spark)
    added = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*added)
    shared = spark.sparkContext.broadcast(models)  # bounded by the labelled sample
    place = docs.columns.index(text)
    kept = [k for k in range(len(docs.columns)) if keep_text or k != place]
    schema = T.StructType([docs.schema[k] for k in kept]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores, rejected = [], [], []
            for a, b in row_slices(batch.column(place), STEP_BYTES):
                texts = batch.column(place)[a:b].to_pylist()
                got = model.identify(texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool))
                names += got[0]
                scores += got[1].tolist()
                rejected += got[2].tolist()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                [*(batch.schema.names[k] for k in kept), *added])

    return docs.mapInArrow(identify, schema)


def documents_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of ``root``, learned from three of four folds."""
    docs = table(spark, root, "documents")
    models = train(docs.where(fold("doc_id", 4) != 2))
    rows = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return identify_language(rows, models, keep_text=False)
