"""Language identification with error-correcting output codes.

Every language has a codeword, and each bit of the codewords splits the
languages in two. One binary classifier per bit says, from the character
n-grams of a text, on which side it lies. Decoding picks the language whose
codeword agrees best with all bits, where each bit counts by how reliable its
classifier is for that language; a few wrong bits are thus corrected. A text
whose two best languages are nearly tied is flagged as ambiguous.

The classifiers are fitted on a sample of about `sample_per_language` labelled
texts per language (all, if there are fewer). Prediction uses the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14
CHARS_AT_ONCE = 1 << 20
EVIDENCE = 50.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed pairs and triples of letters, case ignored; None without a letter.

    Anything between letters counts as one space.
    """
    counts, letters = None, _letters()
    for start in range(0, len(text or ""), CHARS_AT_ONCE):
        code = np.frombuffer(text[start : start + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = letters[code]
        if not letter.any():
            continue
        before = np.concatenate(([True], letter[:-1]))
        code = np.where(letter, code, 32)[letter | before].astype(np.uint32)
        code = np.concatenate(([32], code, [32])).astype(np.uint32)
        pairs = code[:-1] * np.uint32(0x9E3779B1) + code[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + code[2:] * np.uint32(0x27D4EB2F)
        grams = np.concatenate((pairs, triples)) >> np.uint32(32 - 14)
        found = np.bincount(grams, minlength=BUCKETS)
        counts = found if counts is None else counts + found
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: all splits for up to five languages, else well separated random ones."""
    if languages <= 5:
        splits = np.arange(2 ** (languages - 1) - 1)
        rest = [2 * (splits >> i & 1) - 1 for i in range(languages - 1)]
        return np.array([np.ones(len(splits), int), *rest]).reshape(languages, -1)
    random, best = np.random.default_rng(languages), None
    for _ in range(50):
        code = random.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = min((code[i] != code[:i]).sum(axis=1).min() for i in range(1, languages))
        if best is None or apart > best[0]:
            best = (apart, code)
    return best[1]


@dataclass
class LanguageModel:
    """languages, their codewords, the bits' n-gram weights and each bit's reliability per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def bits(self, counts: np.ndarray) -> np.ndarray:
        """The classifiers' margins: evidence for +1 above zero, for -1 below."""
        return self.weights @ counts.astype(np.float32) * (EVIDENCE / max(EVIDENCE, counts.sum()))

    def predict(self, text: str | None, tie: float) -> tuple[str, float, bool]:
        """(language, score, ambiguous); UNKNOWN with score 0 for a text without a letter."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, False
        loss = (self.reliability * np.logaddexp(0, -self.code * self.bits(counts))).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        first = int(loss.argmin())
        second = np.partition(chance, -2)[-2] if len(chance) > 1 else 0.0
        return self.languages[first], float(chance[first]), bool(chance[first] - second < tie)


def _sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About per_language rows of each language, chosen by a hash of the id, or of the text where there is none.

    The table of sizes has a row per language, as the model does, so it is
    broadcast: rows outside the sample are dropped where they are read.
    """
    sizes = labelled.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_n"))
    named = F.coalesce(F.col(id_col).cast("string"), F.col(text_col))
    chance = F.pmod(F.xxhash64(named, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(F.broadcast(sizes), lang_col).where(chance * F.col("_n") < per_language).drop("_n")


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = 2000,
) -> LanguageModel:
    """Learn from the rows with a language; without any, the model predicts UNKNOWN only."""
    sample = _sample(docs.where(F.col(lang_col).isNotNull()), id_col, text_col, lang_col, sample_per_language).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (counts := ngram_counts(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + counts
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})

    grams = (
        sample.mapInPandas(count, "lang string, gram int, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(grams["lang"].unique())
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    counts = np.zeros((len(languages), BUCKETS))
    counts[grams["lang"].map(languages.index), grams["gram"]] = grams["n"]
    chance = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    sides = [[chance[code[:, bit] == side].mean(axis=0) for side in (1, -1)] for bit in range(code.shape[1])]
    weights = np.array([np.log(one / other) for one, other in sides], np.float32).reshape(-1, BUCKETS)
    model = LanguageModel(languages, code, weights, np.ones(code.shape))

    def agree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right, total = np.zeros(code.shape), np.zeros(len(languages))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (found := ngram_counts(text)) is not None:
                    row = languages.index(lang)
                    right[row] += model.bits(found) * code[row] > 0
                    total[row] += 1
        yield pd.DataFrame({"row": range(len(languages)), "total": total, "right": right.tolist()})

    votes = sample.mapInPandas(agree, "row int, total double, right array<double>")
    bits = F.array(*[F.sum(F.col("right")[bit]) for bit in range(code.shape[1])]).alias("right")
    for row in votes.groupBy("row").agg(F.sum("total").alias("total"), bits).collect():
        if row["total"] and code.shape[1]:
            model.reliability[row["row"]] = np.array(row["right"]) / row["total"]
    return model


def language_of(text: Column, model: LanguageModel, tie: float = 0.2) -> Column:
    """struct(lang_pred, score, ambiguous) for a text column.

    ambiguous: the two likeliest languages' probabilities are less than tie apart.
    """

    # Marked so that a filter on the result doesn't predict a second time.
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t, tie) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict.asNondeterministic()(text)


def is_held_out(id_column: Column) -> Column:
    """A fixed quarter of the documents, by a checksum of the id, that is never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **options
) -> DataFrame:
    """docs with held_out, lang_pred, score (0 to 1) and ambiguous; held-out rows aren't learned from.

    lang_pred is UNKNOWN where the text is null or has no letter, and everywhere
    if no row has a language. Rows with a null id can be learned from.
    """
    model = fit_languages(docs.where(~is_held_out(F.col(id_col))), id_col, text_col, lang_col, **options)
    return (
        docs.withColumn("held_out", is_held_out(F.col(id_col)))
        .withColumn("_found", language_of(F.col(text_col), model))
        .withColumns({name: F.col("_found")[name] for name in ("lang_pred", "score", "ambiguous")})
        .drop("_found")
    )


def keep_identified(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **options
) -> DataFrame:
    """The documents with a recognisable language, which replaces a missing label.

    Documents that are ambiguous or have no letter (null and empty texts among them)
    are dropped. Repeated rows stay repeated, columns keep their values whatever
    their names, and an empty table gives an empty result.
    """
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.struct("*").alias("document"))
    found = identify_languages(whole, "id", "text", "lang", **options)
    sure = found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    filled = F.coalesce("lang", "lang_pred").alias(lang_col)
    return sure.select(*[filled if name == lang_col else F.col("document")[name].alias(name) for name in docs.columns])
