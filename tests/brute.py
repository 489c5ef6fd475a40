"""Plain-Python statements of the deal rules, used to check the Spark jobs row by row.

They are deliberately naive (character loops, no regex tricks) so that they
state the rules independently of the Spark expressions under test.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

WORD = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_")


def tag(text, lexicon):
    """Entities of ``text``: leftmost, longest first, word-bounded, no overlap."""
    if text is None:
        return []
    terms = sorted(lexicon, key=lambda t: -len(t))
    out, i, n = [], 0, len(text)
    while i < n:
        hit = None
        if i == 0 or text[i - 1] not in WORD:
            for t in terms:
                j = i + len(t)
                if text.startswith(t, i) and (j == n or text[j] not in WORD):
                    hit = t
                    break
        if hit:
            out.append((hit, lexicon[hit]))
            i += len(hit)
        else:
            i += 1
    return out


def first_of(ents, labels):
    for lab in labels:
        for t, l in ents:
            if l == lab:
                return t
    return "NULL"


def brand(ents):
    return first_of(ents, ["ORG", "PERSON"])


def product(ents):
    return first_of(ents, ["PRODUCT", "WORK_OF_ART", "PERSON", "ORG"])


def price(text):
    if text is None:
        return None
    m = re.search(r"\$ ?[0-9]+([^\n][0-9]+)?", text)
    return m.group(0) if m else ""


def url(text):
    if text is None:
        return None
    m = re.search(r"http[A-Za-z0-9_./:]*", text)
    return m.group(0) if m else ""


def is_deal(username, text, names):
    if username is None or text is None:
        return False
    return username.lower() in names and (
        re.search(r"\$ ?[0-9]", text) is not None or "free" in text.lower()
    )


def tokens(text):
    return re.findall(r"[@#]?[a-z0-9_]+", text.lower()) if text is not None else []


def parse_created_at(s):
    if s is None:
        return None
    try:
        t = datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def amount(text):
    from decimal import Decimal

    if text is None:
        return None
    m = re.search(r"\$ ?([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?", text)
    if not m:
        return None
    v = Decimal(m.group(1).replace(",", "") + (m.group(2) or ""))
    return v if v <= Decimal("9999999999.99") else None


def feed_object(value):
    """The decoded message when it is one JSON object, else None."""
    import json

    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def feed_record(obj):
    u = obj.get("user") or {}
    return (
        obj.get("id_str"), u.get("screen_name"), u.get("location"), u.get("description"),
        u.get("followers_count"), obj.get("text"), obj.get("created_at"),
        obj.get("retweet_count"), obj.get("retweeted"),
    )


def feed_posts(messages):
    """(seq, received_at, post) for every message that is a post with an id_str."""
    out = []
    for seq, rec, value in messages:
        obj = feed_object(value)
        if obj is not None and obj.get("id_str") is not None:
            out.append((seq, rec, obj))
    return out


def quarantine_reason(value):
    if value is None or value.strip() == "":
        return "blank"
    obj = feed_object(value)
    if obj is None:
        return "malformed"
    if "delete" in obj:
        return "delete"
    if "limit" in obj:
        return "limit"
    if obj.get("id_str") is None:
        return "no_id"
    return None


def compact_of_post(obj):
    u = obj.get("user") or {}
    place = obj.get("place") or {}
    quoted = obj.get("quoted_status") or {}
    return (
        obj.get("created_at"), u.get("followers_count"), u.get("description"), u.get("name"),
        obj.get("text"), obj.get("timestamp_ms"), obj.get("quote_count"), place.get("name"),
        obj.get("retweet_count"), quoted.get("retweeted"), obj.get("favorite_count"),
    )
