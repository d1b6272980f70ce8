"""Sources and sinks: typed loaders, catalog registration, landing jobs."""

from revlens.sources.loaders import (
    load_business,
    load_checkins,
    load_lexicon,
    load_reviewers,
    load_reviews,
    load_stopwords,
    load_tips,
    normalise_business,
    normalise_checkins,
    normalise_reviewers,
    normalise_reviews,
    normalise_tips,
    read_raw,
    table_path,
)

__all__ = [
    "load_business",
    "load_checkins",
    "load_lexicon",
    "load_reviewers",
    "load_reviews",
    "load_stopwords",
    "load_tips",
    "normalise_business",
    "normalise_checkins",
    "normalise_reviewers",
    "normalise_reviews",
    "normalise_tips",
    "read_raw",
    "table_path",
]
