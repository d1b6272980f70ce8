"""Column expressions shared by loaders and operators (all JVM-side built-ins)."""

from revlens.functions.parsing import parse_list, parse_wallclock, split_visits
from revlens.functions.text import (
    CLEAN_SPLIT_PATTERN,
    LETTERS_ONLY,
    PLAIN_WORD,
    TOKEN_PATTERN,
    plain_words,
    review_tokens,
    whitespace_words,
)

__all__ = [
    "parse_list",
    "parse_wallclock",
    "split_visits",
    "CLEAN_SPLIT_PATTERN",
    "LETTERS_ONLY",
    "PLAIN_WORD",
    "TOKEN_PATTERN",
    "plain_words",
    "review_tokens",
    "whitespace_words",
]
