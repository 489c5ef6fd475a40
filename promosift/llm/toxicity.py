"""Toxicity scores from a string-kernel support vector machine over sentences.

The kernel counts subsequences of four letters that two sentences share inside
their words, whose edges count as letters; gaps are allowed and weigh less, so
altered, lengthened or broken-up insults still resemble the plain ones.
Landmark words give a Nyström approximation of the kernel, in which a linear
machine is trained on labelled sentences, in parts of a few words.  A toxic
document need not be toxic throughout, so the machine picks the parts that
speak most for the label, learns again, and so on.

The trained machine is linear in the subsequences, so it folds into one table
of weights, and a sentence's margin is the sum of its words' margins.  Words
that would make a sentence toxic by themselves are marked, and a document's
score rises with the number and the share of its marked words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm.columns import fold, row_slices
from promosift.llm.repeated_spans import Fingerprints
from promosift.session import ship_package, table

# The labelled sample: documents per label, and parts of sentences from each (all of them in
# most documents), chosen by hash.  A part holds the words that begin within PART_CHARS.
SAMPLE_DOCS = 800
SAMPLE_PARTS = 60
PART_CHARS = 30
SENTENCE_PART = f"[^.!?\\n]{{1,{PART_CHARS}}}[^.!?\\s]{{0,{2 * PART_CHARS}}}"
LANDMARKS = 400
CHOICES = 4  # how often the sentences that speak for a toxic label are chosen anew
TOXIC_SCORE = 0.7

SPAN = 5  # a subsequence covers at most SPAN + 1 letters
GAP_WEIGHT = 0.6  # for each letter skipped
BLOCK_BYTES = 4 << 20
_BLOCK_PARTS = 3_000  # parts of sentences that one step of the training works on
_LETTERS = 40  # a to z, and other letters folded onto the rest; 0 between words
# Where a subsequence's other letters stand after its first, and its weight.
_PATTERNS = [(a, b, c, GAP_WEIGHT ** (c - 3)) for c in range(3, SPAN + 1) for b in range(2, c) for a in range(1, b)]
_codes: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """Code of each character: 0 for white space, a letter's code, 255 for what is skipped."""
    global _codes
    if _codes is None:
        _codes = np.full(1 << 16, 255, np.uint8)
        for c in range(1 << 16):
            if chr(c).isspace():
                _codes[c] = 0
            elif chr(c).isalpha():
                low = ord(chr(c).lower()[0])
                _codes[c] = low - 96 if 97 <= low <= 122 else 27 + low % (_LETTERS - 27)
    return _codes


class Words:
    """The distinct words of some texts.  Marks and digits are skipped, so that a
    word with characters put between its letters stays one word; so do words
    spelled in single letters with spaces between."""

    def __init__(self, texts: list[str | None]):
        whole = "\n" + "".join((t or "") + "\n\n" for t in texts)  # two breaks, which single letters don't join across
        codes = _letter_codes()[np.minimum(np.frombuffer(whole.encode("utf-32-le", "replace"), np.uint32), 0xFFFF)]
        keep = codes != 255
        ends = 1 + np.cumsum(np.fromiter((len(t or "") + 2 for t in texts), np.int64, len(texts)))
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        codes = codes[keep]
        letter = codes != 0
        single = letter.copy()
        single[1:] &= ~letter[:-1]
        single[:-1] &= ~letter[1:]
        joined = np.zeros(len(codes), bool)  # a space between two single letters
        joined[1:-1] = single[:-2] & ~letter[1:-1] & single[2:]
        ends = np.concatenate([[0], np.cumsum(~joined)])[ends]
        self.codes = codes[~joined]
        letter = self.codes != 0
        start = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        stop = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        self.docs = np.searchsorted(start, np.concatenate([[0], ends]))
        prints = Fingerprints(self.codes)(start, stop)
        _, first, self.place = np.unique(prints, return_index=True, return_inverse=True)
        self.start, self.stop = start[first] - 1, stop[first] + 1  # with the edges

    def subsequences(self, pick: np.ndarray):
        """For each gap pattern: the word (its place in ``pick``) and the number of each subsequence, and their weight."""
        size = self.stop[pick] - self.start[pick]
        ends = np.cumsum(size)
        word = np.repeat(np.arange(len(pick)), size)
        codes = np.append(self.codes, np.zeros(SPAN, np.uint8)).astype(np.int32)
        at = np.arange(ends[-1] if len(pick) else 0) + np.repeat(self.start[pick] - (ends - size), size)
        left = self.stop[pick][word] - at
        for a, b, c, weight in _PATTERNS:
            use = left > c
            p = at[use]
            yield word[use], ((codes[p] * _LETTERS + codes[p + a]) * _LETTERS + codes[p + b]) * _LETTERS + codes[p + c], weight

    def scale(self, pick: np.ndarray) -> np.ndarray:
        """One over the usual length of a word's subsequence vector, from its number of letters."""
        size = self.stop[pick] - self.start[pick]
        return 1 / np.sqrt(np.maximum(1e-9, sum(w * w * np.maximum(size - c, 0) for *_, c, w in _PATTERNS)))


class ToxicityModel:
    """Weights of letter subsequences, and how marked words make a score.

    ``toxic`` and ``clean`` hold each labelled document's sentences, or parts of them.
    """

    def __init__(self, toxic: list[list[str]], clean: list[list[str]]):
        self.weights = np.zeros(_LETTERS ** 4, np.float32)
        self.bias = -1.0
        self.fit = np.array([-3.0, 0, 0])  # without both labels every text scores low
        if toxic and clean:
            self._train(toxic, clean)
            documents = [" \n ".join(d) for d in (*toxic, *clean)]
            x = [self._facts(*self.marked(documents[a:a + 200])) for a in range(0, len(documents), 200)]
            self.fit = _rising_logistic(np.concatenate(x), np.repeat([1.0, 0.0], [len(toxic), len(clean)]))

    def _train(self, toxic: list[list[str]], clean: list[list[str]]) -> None:
        once: dict[str, int] = {}  # sentences that copies repeat count once, and as clean if any clean document has them
        for k, sentences in enumerate((*clean, *toxic)):
            for s in sentences:
                once.setdefault(s, k - len(clean))
        words, bag = Words([*once]), np.array([*once.values()], np.int64)
        if not len(words.start):
            return
        sizes = np.diff(words.docs)
        landmarks = self._landmarks(words, np.repeat(bag >= 0, sizes), np.repeat(np.arange(len(bag)), sizes))
        known = np.unique(np.concatenate([number for _, number, _ in words.subsequences(landmarks)]))
        row = np.full(_LETTERS ** 4, len(known), np.int32)  # of each subsequence in the basis; the last row is empty
        row[known] = np.arange(len(known))
        basis = np.zeros((len(known) + 1, len(landmarks)), np.float32)
        for word, number, weight in words.subsequences(landmarks):
            np.add.at(basis, (row[number], word), weight)
        basis *= words.scale(landmarks).astype(np.float32)

        def kernel(pick: np.ndarray) -> np.ndarray:
            out = np.zeros((len(pick), basis.shape[1]), np.float32)
            for a in range(0, len(pick), 2_000):
                part = pick[a:a + 2_000]
                for word, number, weight in words.subsequences(part):
                    first = np.flatnonzero(np.diff(word, prepend=-1))
                    if len(first):
                        out[a + word[first]] += weight * np.add.reduceat(basis[row[number]], first, axis=0)
                out[a:a + len(part)] *= words.scale(part)[:, None]
            return out

        values, vectors = np.linalg.eigh(kernel(landmarks).astype(float))
        use = values > 1e-3 * values.max()
        project = vectors[:, use] / np.sqrt(values[use])
        parts = np.flatnonzero(sizes)  # those with words
        bag, starts = bag[parts], np.append(words.docs[:-1][parts], len(words.place))
        x = np.ones((len(parts), int(use.sum()) + 1), np.float32)
        for a in range(0, len(parts), _BLOCK_PARTS):
            at = starts[a:a + _BLOCK_PARTS + 1]
            pick, place = np.unique(words.place[at[0]:at[-1]], return_inverse=True)
            each = (kernel(pick) @ project).astype(np.float32)
            x[a:a + len(at) - 1, :-1] = np.add.reduceat(each[place], at[:-1] - at[0], axis=0)
        y = np.where(bag >= 0, 1.0, -1.0)
        chosen = np.ones(len(bag), bool)
        for _ in range(CHOICES):
            cost = np.where(y > 0, max(1.0, (y < 0).sum() / max(1, (chosen & (y > 0)).sum())) ** 0.5, 1.0)
            w = _support_vectors(x[chosen], y[chosen], cost[chosen])
            margin = x @ w
            best = np.full(len(toxic), -np.inf)
            np.maximum.at(best, bag[bag >= 0], margin[bag >= 0])
            again = (y < 0) | (margin >= best[np.maximum(bag, 0)]) | (margin > 1)
            if (again == chosen).all():
                break
            chosen = again
        self.weights[known] = (basis @ (project @ w[:-1]))[:-1]
        self.bias = float(w[-1])

    @staticmethod
    def _landmarks(words: Words, toxic: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        """Words that tell the labels apart most, by different sentences and by different
        words before them (near copies repeat words in the same company), and usual words."""
        n, picks = len(words.start), []
        for company in (sentence, np.concatenate([[0], words.place[:-1]])):
            pairs = np.unique(np.stack([words.place, toxic, company]), axis=1)
            bad, good = (np.bincount(pairs[0][pairs[1] == x], minlength=n) for x in (1, 0))
            share = (bad + 0.5) / (bad.sum() + 1) / ((good + 0.5) / (good.sum() + 1))
            picks += [np.argsort(-bad * np.log(share), kind="stable")[:LANDMARKS // 4], np.argsort(-good, kind="stable")[:LANDMARKS // 4]]
        return np.unique(np.concatenate(picks))

    def marked(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of marked words, and of all words, in each text."""
        words = Words(texts)
        every = np.arange(len(words.start))
        margin = np.zeros(len(every))
        for word, number, weight in words.subsequences(every):
            margin += weight * np.bincount(word, self.weights[number], len(every))
        hit = margin * words.scale(every) + self.bias > 0
        sums = np.concatenate([[0], np.cumsum(hit[words.place])])
        return sums[words.docs[1:]] - sums[words.docs[:-1]], np.diff(words.docs)

    @staticmethod
    def _facts(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(hits)), np.log1p(hits), np.log((hits + 0.1) / (words + 20))])

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._facts(*self.marked(texts)) @ self.fit, -30, 30)))


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the active rows."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = np.flatnonzero(y * (x @ w) < 1)
        square, slope = ridge * np.eye(len(w)), np.zeros(len(w))
        for a in range(0, len(active), _BLOCK_PARTS):
            rows = active[a:a + _BLOCK_PARTS]
            part = x[rows].astype(float)
            weighted = (part * cost[rows][:, None]).T
            square += weighted @ part
            slope += weighted @ y[rows]
        new = np.linalg.solve(square, slope)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _rising_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic weights, none below zero but the first column's: the score never falls as a fact grows."""
    use = np.arange(x.shape[1])
    while True:
        w = _logistic(x[:, use], y, ridge)
        if (w[1:] >= 0).all():
            break
        use = np.delete(use, 1 + np.argmin(w[1:]))
    out = np.zeros(x.shape[1])
    out[use] = w
    return out


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)).sum() + ridge / 2 * w @ w
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        if slope @ step < 1e-9:
            return w
        size = 1.0
        while size > 1e-9 and loss(w + size * step) > loss(w) - 1e-4 * size * (slope @ step):
            size /= 2
        w = w + size * step
    raise RuntimeError("the weights of marked words did not settle")


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model learned from a bounded sample of the labelled texts in ``docs``.

    ``labels`` has doc_id and toxic (0, 1 or null); a document with several
    labels is toxic if one says so.  Documents of any length take part, with
    ``SAMPLE_PARTS`` parts of sentences each.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = docs.where("text is not null").select("doc_id")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    pieces = F.array_distinct(F.regexp_extract_all("text", F.lit(SENTENCE_PART), F.lit(0)))
    chosen = F.slice(F.array_sort(F.transform(pieces, lambda s: F.struct(F.xxhash64(s).alias("at"), s.alias("s")))), 1, SAMPLE_PARTS)
    sample = {}
    for label in (1, 0):  # the ids first, so that no other text is moved
        ids = usable.join(known.where(F.col("toxic") == label), "doc_id", "left_semi").orderBy(order, "doc_id").limit(docs_per_label)
        texts = docs.join(F.broadcast(ids.distinct()), "doc_id").select(chosen["s"].alias("sentences"))
        sample[label] = [r.sentences for r in texts.orderBy("sentences").limit(2 * docs_per_label).collect()]
    return ToxicityModel(sample[1], sample[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_SCORE`` on) of every row.

    Null and empty texts have no marked word and a low score; very long texts
    are scored whole, and an empty table gives an empty one.  Repeated rows
    give repeated results; columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(batch.column("text")[a:b].to_pylist()) for a, b in row_slices(batch.column("text"), BLOCK_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document of ``root``, learned from two of three folds."""
    docs = table(spark, root, "documents")
    model = train(docs.where(fold("doc_id", 3) != 1), table(spark, root, "labels"))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
