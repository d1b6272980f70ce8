r"""Line-first cleaning of documents with built-in column functions only.

Every line of a text is judged on its own. A line fails if it is

* badly punctuated: on average more than one symbol of `#*$%&|<>` or more than
  one run of repeated marks such as `!!` for every `words_per_mark` words;
* navigation: three or more short entries divided by `|`, `»`, `›`, `•` or `>`;
* boilerplate: at most `boilerplate_words` words around a stock phrase of web
  pages (cookie notices, log-in prompts, script warnings);
* cut off: at most `boilerplate_words` words that end in an ellipsis, as teasers of
  other pages do.

Failing lines are removed. A document whose remaining lines hold less than
`min_kept_share` of its words is rejected, and so is one that fails the base
rules: fewer than `min_words` words, or more than half of its words in
three-word windows that occur more than once.

All of it is one pass over each row: no shuffle, no Python and no join, so a
plan stays one scan whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOL = "[#*$%&|<>]"
MARKS = r"[#*$%&|<>]|[!?]{2,}"
SEPARATOR = "[|»›•>]"
NAVIGATION = r"^[^|»›•>]{0,40}(?:[|»›•>][^|»›•>]{0,40}){2,}$"
# Stock phrases of web pages, in English, German, French and Spanish.
PHRASES = (
    "accept cookies", "accept all cookies", "uses cookies", "cookie policy", "enable javascript", "skip to content",
    "skip to main content", "click here", "sign up", "log in to", "login to", "subscribe to our", "share on facebook",
    "terms of use", "terms of service", "privacy policy", "all rights reserved", "back to top",
    "alle cookies akzeptieren", "verwendet cookies", "javascript aktivieren", "zum inhalt springen", "hier klicken",
    "newsletter abonnieren", "nutzungsbedingungen", "datenschutzerklärung", "alle rechte vorbehalten", "nach oben",
    "accepter les cookies", "utilise des cookies", "activer javascript", "aller au contenu", "cliquez ici",
    "abonnez-vous", "conditions d'utilisation", "politique de confidentialité", "tous droits réservés", "haut de page",
    "aceptar las cookies", "utiliza cookies", "activar javascript", "saltar al contenido", "haz clic aquí",
    "suscríbete", "condiciones de uso", "política de privacidad", "todos los derechos reservados", "volver arriba",
)
BOILERPLATE = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(PHRASES)})(?!\p{{L}})"
CUT_OFF = r"(?:\.\.\.|…)[ \t\x0B\f\r]*$"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _line_passes(line: Column, words_per_mark: int, boilerplate_words: int) -> Column:
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return (
        (F.regexp_count(line, F.lit(MARKS)) * words_per_mark <= words)
        & ~(line.rlike(SEPARATOR) & line.rlike(NAVIGATION))
        & ~((words <= boilerplate_words) & (line.rlike(BOILERPLATE) | line.rlike(CUT_OFF)))
    )


def judge_documents(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    min_kept_share: float = 0.5,
    words_per_mark: int = 4,
    boilerplate_words: int = 20,
) -> DataFrame:
    """docs with the columns of the verdict added (replacing columns of the same names).

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found at least twice), base_failed, cleaned_text (the
    text without its failing lines), kept_words (words in it) and kept. Windows
    are compared by a 64-bit hash. A null text has no words and is rejected;
    its cleaned_text is null. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The last two windows are shorter, one and two words, and so equal no other.
    windows = F.transform(
        "_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    )
    ordered = F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("hash"), i.alias("i"))))
    same = lambda window, other: F.coalesce(window["hash"] == F.get("_ordered", other)["hash"], F.lit(False))
    repeated = F.transform(
        F.filter("_ordered", lambda window, i: same(window, i - 1) | same(window, i + 1)), lambda window: window["i"]
    )
    # Windows in order of position cover three words each, less what the window before has covered.
    covered = F.aggregate(
        F.array_sort(repeated),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda seen, i: F.struct(i.alias("last"), (seen["words"] + F.least(F.lit(3), i - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    # Always true. Spark copies a filter's deterministic columns into the filter, where the nested array
    # expressions would be evaluated anew for every element.
    evaluate_once = F.monotonically_increasing_id() >= 0
    filled = F.filter("_lines", lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    passing = F.filter("_lines", lambda line: _line_passes(line, words_per_mark, boilerplate_words))
    return (
        docs.withColumns({"_words": _words(text), "_lines": F.split(text, "\n")})
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "_windows": windows,
            "_filled": filled,
            "cleaned_text": F.when(F.col(text_col).isNotNull(), F.array_join(passing, "\n")),
        })
        .withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
        .withColumns({
            "word_chars": (F.length(text) - F.regexp_count(text, F.lit(r"[ \t\n\x0B\f\r]"))).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
            "kept_words": F.when(F.col("cleaned_text") == text, F.col("n_words"))
            .when(F.col(text_col).isNull(), 0)
            .otherwise(F.size(_words(F.col("cleaned_text")))),
        })
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("kept_words") >= min_kept_share * F.col("n_words")) & evaluate_once)
        .drop("_words", "_lines", "_windows", "_filled", "_ordered")
    )


def keep_clean(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", **rules) -> DataFrame:
    """The documents that pass, with their failing lines removed.

    length_col, if the table has it, is set to the cleaned text's characters. Null
    and empty texts are too short to pass, repeated rows stay repeated, other columns
    keep their values whatever their names, and an empty table gives an empty result.
    """
    whole = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("document"))
    changed = {
        length_col: F.length("cleaned_text").cast("long").alias(length_col or ""),
        text_col: F.col("cleaned_text").alias(text_col),
    }
    judged = judge_documents(whole, "text", **rules).where("kept")
    return judged.select(*[changed.get(name, F.col("document")[name].alias(name)) for name in docs.columns])
