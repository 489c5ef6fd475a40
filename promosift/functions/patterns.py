"""Text patterns: price mentions, price text, links, tokens and dollar amounts.

The price and link patterns keep the quirks of the deal loader that fills the
deals table, so stored and newly extracted rows agree:

* price text: ``$``, an optional space, digits, then optionally any one
  character and more digits (``$1,299.99`` gives ``$1,299``; ``$10-20`` gives
  ``$10-20``; ``$5 4 left`` gives ``$5 4``);
* link: ``http`` followed by letters, digits, ``_``, ``.``, ``/`` and ``:``
  (a ``-``, ``?``, ``=`` or ``%`` ends it; a trailing full stop is kept).

No match gives ``''`` rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '$', at most one space, then a digit.
PRICE_MENTION = r"\$ ?[0-9]"
# First dollar amount as written; the middle '.' is any character but a line break.
PRICE_TEXT = r"\$ ?[0-9]+(.[0-9]+)?"
# First link-like run.
URL_TEXT = r"http[A-Za-z0-9_./:]*"
# Tokens of lower-cased text: an optional '@' or '#', then letters, digits, '_'.
TOKEN = r"[@#]?[a-z0-9_]+"
# A numeric dollar amount: '$', an optional space, plain digits or 1-3 digits
# with ',ddd' groups, then an optional '.' and one or two digits.
AMOUNT = r"\$ ?([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_price(text="text") -> Column:
    return _c(text).rlike(PRICE_MENTION)


def mentions_free(text="text") -> Column:
    return F.lower(_c(text)).contains("free")


def price_text(text="text") -> Column:
    return F.regexp_extract(_c(text), PRICE_TEXT, 0)


def url_text(text="text") -> Column:
    return F.regexp_extract(_c(text), URL_TEXT, 0)


def tokens(text="text") -> Column:
    """Tokens of the lower-cased text, in order, repeats kept; null text gives null."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN), 0)


def dollar_amount(text="text") -> Column:
    """The first dollar amount in the text as DECIMAL(12,2); null when none or too large."""
    whole = F.regexp_replace(F.regexp_extract(_c(text), AMOUNT, 1), ",", "")
    frac = F.regexp_extract(_c(text), AMOUNT, 2)
    return F.when(whole != "", F.concat(whole, frac).try_cast("decimal(12,2)"))
