"""Declared schemas of the raw tables and of the typed tables the loaders return.

Raw tables are read with these schemas, never inferred, so a malformed or
sparse input cannot change column types from one run to the next.
"""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_MAP = T.MapType(T.StringType(), T.StringType())
_ARR = T.ArrayType(T.StringType())
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_BUSINESS = _struct(
    ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
    ("review_count", _L), ("is_open", _L), ("attributes", _MAP), ("categories", _S),
    ("hours", _MAP),
)

RAW_REVIEW = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
    ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S), ("date", _S),
)

RAW_REVIEWER = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("member_since", _S),
    ("useful", _L), ("funny", _L), ("cool", _L), ("fans", _L), ("friends", _S),
    ("elite", _S), ("average_stars", _D),
)

RAW_CHECKIN = _struct(("business_id", _S), ("date", _S))

RAW_TIP = _struct(
    ("user_id", _S), ("business_id", _S), ("text", _S), ("date", _S),
    ("compliment_count", _L),
)

LEXICON = _struct(("word", _S), ("tag", _S))

STOPWORD = _struct(("word", _S))

RAW_SCHEMAS = {
    "business": RAW_BUSINESS,
    "review": RAW_REVIEW,
    "reviewer": RAW_REVIEWER,
    "checkin": RAW_CHECKIN,
    "tip": RAW_TIP,
    "lexicon": LEXICON,
    "stopword": STOPWORD,
}

BUSINESS = _struct(
    ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
    ("review_count", _L), ("is_open", _L), ("attributes", _MAP), ("categories", _ARR),
    ("hours", _MAP),
)

REVIEW = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
    ("useful", _L), ("funny", _L), ("cool", _L), ("text", _S), ("date", _TS),
)

USER = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("joined_at", _TS),
    ("useful", _L), ("funny", _L), ("cool", _L), ("fans", _L), ("friends", _ARR),
    ("elite", _ARR), ("average_stars", _D),
)

CHECKIN = _struct(("business_id", _S), ("date", _TS))

TIP = _struct(
    ("user_id", _S), ("business_id", _S), ("text", _S), ("date", _TS),
    ("compliment_count", _L),
)

# Landed tips also keep the date as delivered: tips have no id, and two whose dates can't be read may differ.
LANDED_TIP = _struct(*[(f.name, f.dataType) for f in TIP], ("date_text", _S))
