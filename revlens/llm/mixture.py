"""Mixing sources to target weights.

Every source has a weight and gets its share of the words that the mix takes.
Inside a source the documents are ordered by a random key (a hash of the id),
word counts are summed up in that order, and the source is cut where its budget
is spent. A source whose budget exceeds its size is taken in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.running_totals import with_running_total
from revlens.session import checkpoint


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    words = F.size(F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), ""))
    return F.when(text.isNull(), 0).otherwise(words).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """Sources with position: 0, 1, ... in code point order, null last."""
    order = F.col("source").asc_nulls_last()
    placed = checkpoint(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    before = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")
    )
    here = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return placed.withColumn("here", here).join(before, "part").withColumn(
        "position", F.col("before") + F.col("here") - 1
    ).drop("part", "here", "before", "n")


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """(source, source_size) with the words to take from each source, as `target`.

    Sources in code point order, null last, take the weights in turn. Together
    they get share times all words; no target exceeds max_epochs times its
    source, and what a full source can't take is shared out again by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    rows = checkpoint(
        _ranked(sources).withColumns({"weight": weight, "most": F.col("source_size") * float(max_epochs)})
    )
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    # Per unit of weight every source that isn't full gets `level`; raising it fills more of them.
    level, full = 0.0, -1
    while True:
        is_full = F.col("most") <= F.lit(level) * F.col("weight")
        state = rows.agg(
            F.count(F.when(is_full, 1)).alias("full"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(~is_full, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        if state["full"] == full or not state["open"]:
            break
        full, level = state["full"], (share * total - state["taken"]) / state["open"]
    return rows.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **shares
) -> DataFrame:
    """Per document: id, size (words), source_size, target (its source's) and taken (words, repeats counted).

    Documents are taken whole: each as often as its source has full epochs in
    the target, and once more up to the document that the cut falls into, which
    is taken if more than half of it lies before the cut. The order is a hash of
    the id, so that reruns agree. Null sources form one source; rows with the
    same id and text are taken as separate documents. shares are the options of
    source_targets.
    """
    sized = checkpoint(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = checkpoint(source_targets(sizes, **shares).withColumn("group", F.xxhash64("source", F.col("source").isNull())))
    n_rows = sized.count()
    rows = sized.withColumns({
        "group": F.xxhash64("source", F.col("source").isNull()), "key": F.xxhash64("id", F.col("id").isNull())
    })
    placed = with_running_total(rows, "group", "key", F.col("size"), "before", "id", "size", n_rows=n_rows)
    joined = placed.join(targets.select("group", "source_size", "target"), "group")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    once_more = (F.col("before") + F.col("size") / 2 < rest).cast("long")
    return joined.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (epochs + once_more)).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it.

    Documents without words and documents past the cut are left out. Rows
    without an id are taken by the mix of all such rows; of rows that share an
    id, each is repeated as the largest take among them says.
    """
    taken = mix_sources(docs, id_col, **options).where(F.col("taken") > 0)
    copies = taken.groupBy(F.col(id_col).alias("_id")).agg(
        F.max((F.col("taken") / F.col("size")).cast("int")).alias("_copies")
    )
    return (
        docs.join(copies, docs[id_col].eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
