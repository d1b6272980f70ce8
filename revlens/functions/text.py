"""Tokenisers for review text, as built-in regular-expression column functions.

Three distinct ways to split text are used by the reports and must stay distinct:

* plain words: lower-case, split on the single space character, keep pieces made
  only of a-z (a word count that ignores anything unusual);
* white-space words: lower-case, split on any run of Unicode white space, keep
  pieces made only of letters of any script;
* tokens: ordered word-and-punctuation tokens with case kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece made only of one or more letters a-z (\z: no trailing newline allowed).
PLAIN_WORD = r"\A[a-z]+\z"

# A piece made only of letters of any script.
LETTERS_ONLY = r"\A\p{L}+\z"

# Any run of Unicode white space.
CLEAN_SPLIT_PATTERN = r"(?U)\s+"

# Word tokens (letters or digits, joined by single apostrophes or hyphens) or one
# code point that is neither white space, letter nor digit.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_words(text) -> Column:
    """Array of plain lower-case words (split on ' ', a-z only)."""
    pieces = F.split(F.lower(_c(text)), " ")
    return F.filter(pieces, lambda x: x.rlike(PLAIN_WORD))


def whitespace_words(text) -> Column:
    """Array of lower-cased letter-only pieces split on any white space, in order."""
    pieces = F.split(F.lower(_c(text)), CLEAN_SPLIT_PATTERN)
    return F.coalesce(
        F.filter(pieces, lambda x: x.rlike(LETTERS_ONLY)), F.array().cast("array<string>")
    )


def review_tokens(text) -> Column:
    """Ordered word and punctuation tokens of a text; null text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(_c(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )
