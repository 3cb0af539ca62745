"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import side, stored


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, per_label: int, most: int) -> DataFrame:
    """Rows (doc_id, label) of up to ``per_label`` documents for each label and ``most`` in all.

    Documents are drawn in the order of a hash of their id, so the same table gives the same sample.
    """
    drawn = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"]).select("doc_id", "label")
    drawn = stored(drawn.withColumn("draw", F.xxhash64("doc_id", F.lit("sample"))), "drawn-labels")
    # Of a frequent label only the lowest draws have a chance, so the others never meet in one task.
    sizes = side(drawn.groupBy("label").agg(F.count("*").alias("rows")))
    low = (F.col("draw") / 2.0**64 + 0.5) * F.col("rows") <= 2 * per_label + 50
    turn = F.expr("row_number() over (partition by label order by draw, doc_id)")
    ranked = drawn.join(sizes, "label").where(low).withColumn("turn", turn).where(F.col("turn") <= per_label)
    return ranked.orderBy("turn", "label").limit(most).select("doc_id", "label")
