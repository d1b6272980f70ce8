"""Parsing of delivered text fields: wall-clock times and delimited lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: 'YYYY-MM-DD', optionally followed by ' ' or 'T' and 'HH:MM:SS'.
# The cast alone is more lenient (single-digit months, edge spaces, fractions), so the
# shape is checked first; the cast then rejects impossible calendar times.
WALLCLOCK_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Trims white space of any script from both ends of a list item.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c) -> Column:
    """Text to timestamp_ntz, keeping the written wall-clock time; null if not a real time."""
    c = _c(c)
    return F.when(c.rlike(WALLCLOCK_SHAPE), c.try_cast("timestamp_ntz"))


def parse_list(c) -> Column:
    """Comma-separated text or JSON array text to an array of trimmed, non-empty items.

    Null, '' and 'None' give an empty array; order, case and repeats are kept.
    Malformed JSON array text gives an empty array.
    """
    c = _c(c)
    raw = F.when(c.startswith("["), F.from_json(c, "array<string>")).otherwise(F.split(c, ","))
    items = F.transform(raw, lambda x: F.regexp_replace(x, _EDGE_SPACE, ""))
    kept = F.filter(items, lambda x: x.isNotNull() & (x != ""))
    empty = F.array().cast("array<string>")
    return F.when(c.isNull() | c.isin("", "None"), empty).otherwise(F.coalesce(kept, empty))


def split_visits(c) -> Column:
    """Packed visit text to an array of trimmed items; null or '' gives one null item."""
    c = _c(c)
    items = F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, _EDGE_SPACE, ""))
    return F.when(c.isNull() | (c == ""), F.array(F.lit(None).cast("string"))).otherwise(items)


# Opening hours: 'H:M - H:M' with real hours and minutes, with or without leading zeros.
_CLOCK = r"([01]?[0-9]|2[0-3]):([0-5]?[0-9])"
OPENING_HOURS = rf"\A{_CLOCK} - {_CLOCK}\z"


def closing_minute(c) -> Column:
    """Minutes from the opening day's midnight to the closing time of 'H:M - H:M' text.

    A closing time earlier than the opening time lies on the next day. Equal times
    and any other text give null.
    """
    c = _c(c)
    part = lambda i: F.regexp_extract(c, OPENING_HOURS, i).try_cast("int")
    opens, closes = part(1) * 60 + part(2), part(3) * 60 + part(4)
    return F.when(closes < opens, closes + 24 * 60).when(closes > opens, closes)


# Literal text of attributes: a value in single quotes, with or without a u before them, or anything up to a comma.
_QUOTED = r"(?s)\Au?'(.*)'\z"
_PAIR = r"(u?'[^']*'|[^,:{}]+):(\s*u?'[^']*'|[^,{}]*)"


def _literal(c: Column) -> Column:
    """A literal without white space around it and without its quotes; null for '' and None."""
    plain = F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), _QUOTED, "$1")
    return F.when(~plain.isin("", "None"), plain)


def parse_attributes(c) -> Column:
    """A map of names to literal text as an array of (attribute, value), without absent values.

    Nested text such as {'lot': True} gives one entry per pair, named after both.
    """

    def entries(entry: Column) -> Column:
        name, value = entry["key"], F.regexp_replace(entry["value"], _EDGE_SPACE, "")
        pairs = F.transform(
            F.regexp_extract_all(value, F.lit(_PAIR), 0),
            lambda pair: F.struct(
                F.concat(name, F.lit("."), _literal(F.regexp_extract(pair, _PAIR, 1))).alias("attribute"),
                _literal(F.regexp_extract(pair, _PAIR, 2)).alias("value"),
            ),
        )
        single = F.array(F.struct(name.alias("attribute"), _literal(value).alias("value")))
        return F.when(value.startswith("{") & value.endswith("}"), pairs).otherwise(single)

    found = F.flatten(F.transform(F.map_entries(_c(c)), entries))
    return F.filter(found, lambda one: one["attribute"].isNotNull() & one["value"].isNotNull())
