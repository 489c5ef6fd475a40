"""Fixed schemas of raw posts, compact posts, deals, board rows and feed records.

Raw posts are always read with ``RAW_POST`` so that no inference pass over
the archive is needed and every month gets the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


USER = T.StructType([
    _f("name", _S), _f("screen_name", _S), _f("description", _S),
    _f("location", _S), _f("followers_count", _L),
])
PLACE = T.StructType([_f("name", _S)])
EXTENDED = T.StructType([_f("full_text", _S)])
QUOTED = T.StructType([_f("retweeted", _B), _f("text", _S), _f("extended_tweet", EXTENDED)])
REPOSTED = T.StructType([_f("text", _S), _f("extended_tweet", EXTENDED)])

# Post fields shared by archived lines and live feed messages.
POST_FIELDS = [
    _f("id", _L), _f("id_str", _S), _f("created_at", _S), _f("timestamp_ms", _S),
    _f("text", _S), _f("lang", _S),
    _f("quote_count", _L), _f("retweet_count", _L), _f("favorite_count", _L),
    _f("retweeted", _B),
    _f("user", USER), _f("place", PLACE), _f("extended_tweet", EXTENDED),
    _f("quoted_status", QUOTED), _f("retweeted_status", REPOSTED),
]

# A delete notice as it appears inside an archived JSON line.
DELETE_NOTICE = T.StructType([
    _f("status", T.StructType([_f("id", _L), _f("id_str", _S)])),
    _f("timestamp_ms", _S),
])

# One JSON line of the archive, as written by the feed.
RAW_JSON_LINE = T.StructType(POST_FIELDS + [_f("delete", DELETE_NOTICE)])

# One archived post row: where it was stored, then the post fields.
RAW_POST = T.StructType(
    [_f("archive", _S), _f("member", _S)] + POST_FIELDS + [_f("deleted_status_id", _L)]
)
RAW_POST_COLUMNS = [f.name for f in RAW_POST.fields]

COMPACT_COLUMNS = [
    "created_at", "follower_count", "description", "username", "text",
    "timestamp_ms", "quote_count", "location", "retweet_count", "retweeted",
    "favorite_count",
]
ENRICHMENT_COLUMNS = ["brand", "product", "Price", "url"]
DEAL_COLUMNS = COMPACT_COLUMNS + ENRICHMENT_COLUMNS
STORED_DEAL_COLUMNS = DEAL_COLUMNS + ["post_id"]

STORED_DEAL = T.StructType([
    _f("created_at", _S), _f("follower_count", _L), _f("description", _S),
    _f("username", _S), _f("text", _S), _f("timestamp_ms", _S),
    _f("quote_count", _L), _f("location", _S), _f("retweet_count", _L),
    _f("retweeted", _B), _f("favorite_count", _L),
    _f("brand", _S), _f("product", _S), _f("Price", _S), _f("url", _S),
    _f("post_id", _L),
])

BOARD_COLUMNS = ["Time", "Text", "User", "Product", "Price", "Brand", "Followers", "url"]

STREAM_RECORD = T.StructType([
    _f("id", _S), _f("user_name", _S), _f("user_location", _S),
    _f("user_description", _S), _f("followers_count", _L), _f("text", _S),
    _f("creation_time", _S), _f("retweets", _L), _f("is_retweet", _B),
])
STREAM_RECORD_COLUMNS = [f.name for f in STREAM_RECORD.fields]

# A live feed message: arrival number and time, connection and the raw JSON.
FEED_MESSAGE = T.StructType([
    _f("seq", _L), _f("received_at", T.TimestampType()), _f("conn_id", T.IntegerType()),
    _f("value", _S),
])

ENTITY = T.StructType([_f("text", _S), _f("label", _S)])
ENTITIES = T.ArrayType(ENTITY)
