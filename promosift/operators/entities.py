"""Named-entity tagging and the brand / product selection rules.

Tagging turns a text column into ``array<struct<text, label>>`` in text order.
Three backends share that output type:

* ``DictionaryTagger`` (default): terms of a lexicon table found in the text
  case-sensitively, left to right, the longest term first at each position,
  not touching an ASCII letter, digit or underscore on either side, without
  overlap.  The lexicon becomes one alternation pattern evaluated by the JVM
  regex engine (``regexp_extract_all``), so tagging stays inside Spark's
  generated code with no Python worker.
* ``JoinedTagger``: the same rules for a lexicon of any size, which is joined
  with the texts on each term's first words.
* ``ModelTagger``: a caller-supplied statistical model run in an iterator
  pandas UDF; the model is loaded once per Python worker and reused for
  every batch.

The selection rules are native array expressions over the tagged column:
brand = first ORG, else first PERSON, else 'NULL'; product = first PRODUCT,
else WORK_OF_ART, else PERSON, else ORG, else 'NULL'.  Label priority beats
position, and one entity may be both brand and product.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promosift.operators.rows import one_per_key
from promosift.operators.vocabulary import with_entries
from promosift.schemas import ENTITIES
from promosift.session import collect_bounded, ship_package

DEAL_LABELS = ("ORG", "PRODUCT", "WORK_OF_ART", "PERSON")
# Order in which entity labels supply the product and the brand.
PRODUCT_PRIORITY = ("PRODUCT", "WORK_OF_ART", "PERSON", "ORG")
BRAND_PRIORITY = ("ORG", "PERSON")
MISSING = "NULL"

# The regex backend compiles the whole lexicon into one prefix-trie pattern
# that travels with every task; larger lexicons are joined.
MAX_LEXICON_TERMS = 20_000

_WORD = "A-Za-z0-9_"


def _java_escape(term: str) -> str:
    """Escape a literal for the Java regex engine: every ASCII non-alphanumeric."""
    return "".join(
        "\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in term
    )


def _trie_alternation(node: dict) -> str:
    """Alternation over a prefix trie; ``None`` marks the end of a term.

    A term that continues into longer terms becomes ``prefix(?:longer)?``:
    the greedy group tries the longer terms first and falls back to the
    shorter one, and single-child chains are emitted as one literal run.
    """
    alts = []
    for ch in sorted(k for k in node if k is not None):
        child, lit = node[ch], _java_escape(ch)
        while None not in child and len(child) == 1:
            (nxt, child), = child.items()
            lit += _java_escape(nxt)
        rest = _trie_alternation(child) if any(k is not None for k in child) else ""
        if not rest:
            alts.append(lit)
        elif None in child:
            alts.append(f"{lit}(?:{rest})?")
        else:
            alts.append(f"{lit}(?:{rest})")
    return "|".join(alts)


def lexicon_pattern(terms: list[str]) -> str:
    """One word-bounded pattern over all terms, shaped as a prefix trie.

    Terms that can match at the same position are prefixes of one another,
    so the trie's depth-first order is longest-first: a match is the longest
    term that fits there without touching a word character, and backtracking
    falls back to shorter terms.  Matching costs the depth of the trie per
    position instead of one attempt per term.
    """
    root: dict = {}
    for t in set(terms):
        node = root
        for ch in t:
            node = node.setdefault(ch, {})
        node[None] = True
    return f"(?<![{_WORD}])(?:{_trie_alternation(root)})(?![{_WORD}])"


class ColumnTagger:
    """A tagger whose ``entities`` is an expression on one row, also in a stream."""

    per_row = True

    def tag(self, df: DataFrame, text: str = "text", out: str = "entities") -> DataFrame:
        """``df`` with the entities of its texts in column ``out``."""
        return df.withColumn(out, self.entities(text))


class DictionaryTagger(ColumnTagger):
    """Tag entities from a ``(term, label)`` lexicon table of at most ``MAX_LEXICON_TERMS``."""

    def __init__(self, lexicon: DataFrame, term_col: str = "term", label_col: str = "label"):
        rows = collect_bounded(
            lexicon.where(F.col(term_col).isNotNull() & (F.col(term_col) != ""))
            .select(term_col, label_col),
            MAX_LEXICON_TERMS,
            "entity lexicon",
        )
        self.labels = {r[0]: r[1] for r in rows}
        self.pattern = lexicon_pattern(list(self.labels))

    def entities(self, text="text") -> Column:
        text = F.col(text) if isinstance(text, str) else text
        if not self.labels:
            return F.array().cast(ENTITIES)
        lookup = F.create_map(*[F.lit(x) for kv in self.labels.items() for x in kv])
        found = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        tagged = F.transform(
            found,
            lambda m: F.struct(m.alias("text"), F.try_element_at(lookup, m).alias("label")),
        )
        return F.coalesce(tagged, F.array().cast(ENTITIES))


# A term's key: its first two words and what stands between them, else its only
# word, or its first character if that belongs to no word.  All begin where a
# match may begin, so a text that holds the term has its key as well.
_FIRST_WORDS = f"^(?:[{_WORD}]+(?:[^{_WORD}]+[{_WORD}]+)?|[^{_WORD}])"
_TEXT_KEYS = [(f"[{_WORD}]+", 0), (f"(?<![{_WORD}])(?=([{_WORD}]+[^{_WORD}]+[{_WORD}]+))", 1), (f"(?<![{_WORD}])[^{_WORD}]", 0)]


class JoinedTagger:
    """Tag entities from a ``(term, label)`` lexicon table of any size.

    Texts meet the terms that begin with the same words; the few that a text
    contains make up a pattern of its own, which applies the rules of
    ``DictionaryTagger``.  Works on batches only, as it groups rows.
    """

    per_row = False

    def __init__(self, lexicon: DataFrame, term_col: str = "term", label_col: str = "label"):
        terms = lexicon.select(F.col(term_col).alias("term"), F.col(label_col).alias("label")).where("term != ''")
        escaped = F.regexp_replace("term", r"([\x00-\x7F&&[^A-Za-z0-9]])", r"\\$1")
        entry = F.struct((-F.length("term")).alias("order"), "term", "label", escaped.alias("pattern"))
        self.entries = one_per_key(terms, "term").select(F.regexp_extract("term", _FIRST_WORDS, 0).alias("key"), entry.alias("entry"))

    def tag(self, df: DataFrame, text: str = "text", out: str = "entities") -> DataFrame:
        """``df`` with the entities of its texts in column ``out``."""
        keys = F.concat(*[F.regexp_extract_all("__text", F.lit(pattern), F.lit(group)) for pattern, group in _TEXT_KEYS])
        found = with_entries(df, text, keys, self.entries, "__terms", F.contains("__text", F.col("entry.term")))
        terms = F.array_sort("__terms")  # the longest first
        choice = F.array_join(F.transform(terms, lambda t: t["pattern"]), "|")
        pattern = F.concat(F.lit(f"(?<![{_WORD}])(?:"), choice, F.lit(f")(?![{_WORD}])"))
        labels = F.map_from_arrays(F.transform("__terms", lambda t: t["term"]), F.transform("__terms", lambda t: t["label"]))
        matches = F.regexp_extract_all(text, pattern, F.lit(0))
        tagged = F.transform(matches, lambda m: F.struct(m.alias("text"), F.try_element_at(labels, m).alias("label")))
        return found.withColumn(out, F.coalesce(tagged, F.array().cast(ENTITIES))).drop("__terms")


def lexicon_tagger(lexicon: DataFrame, term_col: str = "term", label_col: str = "label") -> DictionaryTagger | JoinedTagger:
    """The tagger that suits the size of the lexicon."""
    small = lexicon.limit(MAX_LEXICON_TERMS + 1).count() <= MAX_LEXICON_TERMS
    return (DictionaryTagger if small else JoinedTagger)(lexicon, term_col, label_col)


_MODELS: dict[str, object] = {}


def loaded_model(key: str, load: Callable[[], object]) -> object:
    """The model named ``key``, loaded on first use in this process."""
    if key not in _MODELS:
        _MODELS[key] = load()
    return _MODELS[key]


class ModelTagger(ColumnTagger):
    """Tag entities with a statistical model supplied as a loader.

    ``load_model`` is called at most once per Python worker process; the
    returned object must be callable on a list of texts and return, for each
    text, a list of ``(text, label)`` pairs in text order.  Batches arrive as
    Arrow record batches, so the model sees many texts per call.
    """

    def __init__(self, load_model: Callable[[], Callable[[list[str]], list[list[tuple[str, str]]]]],
                 spark=None):
        self.load_model = load_model
        self.key = uuid.uuid4().hex
        if spark is not None:
            ship_package(spark)

    def entities(self, text="text") -> Column:
        load_model, key = self.load_model, self.key

        @F.pandas_udf(ENTITIES)
        def tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            # Imported here: the function travels by value, and only the module itself
            # lives as long as its worker process.
            from promosift.operators import entities

            model = entities.loaded_model(key, load_model)
            for texts in batches:
                mask = texts.notna()
                out = [[] for _ in range(len(texts))]
                idx = [i for i, ok in enumerate(mask) if ok]
                if idx:
                    tagged = model([texts.iloc[i] for i in idx])
                    for i, ents in zip(idx, tagged):
                        out[i] = [{"text": t, "label": lab} for t, lab in ents]
                yield pd.Series(out)

        text = F.col(text) if isinstance(text, str) else text
        return tag(text)


def label_texts(entities, label: str) -> Column:
    """Texts of the entities carrying ``label``, in text order, repeats kept."""
    ents = F.col(entities) if isinstance(entities, str) else entities
    return F.transform(F.filter(ents, lambda e: e["label"] == label), lambda e: e["text"])


def bucket_columns(entities="entities") -> list[Column]:
    """One array column per deal label: ORG, PRODUCT, WORK_OF_ART, PERSON."""
    return [label_texts(entities, lab).alias(lab) for lab in DEAL_LABELS]


def _first_by_priority(entities, priority, missing) -> Column:
    firsts = [F.get(label_texts(entities, lab), 0) for lab in priority]
    return F.coalesce(*firsts, F.lit(missing))


def brand(entities="entities", missing=MISSING) -> Column:
    return _first_by_priority(entities, BRAND_PRIORITY, missing)


def product(entities="entities", missing=MISSING) -> Column:
    return _first_by_priority(entities, PRODUCT_PRIORITY, missing)


def add_brand_product(df: DataFrame, tagger, text: str = "text", missing=MISSING) -> DataFrame:
    """Add ``brand`` then ``product``, tagging each text once.

    The tagged column is computed in its own projection and referenced twice;
    Spark does not inline a non-trivial expression into two consumers, so the
    tagger runs once per row.
    """
    tmp = "__entities"
    return (
        tagger.tag(df, text, tmp)
        .withColumn("brand", brand(tmp, missing))
        .withColumn("product", product(tmp, missing))
        .drop(tmp)
    )
