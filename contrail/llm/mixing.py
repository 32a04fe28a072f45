"""Mixing sources to target weights without sorting: hash-threshold histograms.

Every document has a fixed hash. A source that is to give a part of its words gives the
documents below a threshold of the hash. The threshold is found from word sums by source
and hash bucket; only the bucket in which the budget runs out is cut finer, until it holds
one document. More budget only raises a threshold, so a larger mix contains the smaller.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_TIMES = 2
HASH_BITS, LEVEL_BITS = 60, 12


def text_size(column: str) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(id_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 64 - HASH_BITS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source.

    The weights repeat over the sources in code-point order, null last. A target stops at
    ``MOST_TIMES`` the source's size; what it can't take is shared by weight among the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on.
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.lit(MOST_TIMES) * F.col("source_size")
    by_fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    left = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # With sources filling up in this order, words for each weight if all before are full.
    level = ((F.lit(TOTAL_SHARE) * F.sum("source_size").over(everywhere) - F.sum(cap).over(everywhere)
              + F.sum(cap).over(left)) / F.sum("weight").over(left))
    return (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (order - 1) % len(WEIGHTS) + 1))
            .withColumn("level", level)
            .withColumn("target", F.least(cap.cast("double"), F.max("level").over(everywhere) * F.col("weight")))
            .select("source", "source_size", "target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source, how often all its documents are taken (``times``), and the hash
    below which they are taken once more (``below``)."""
    part = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = saved(targets.withColumn("times", part.cast("int"))
                  .withColumn("budget", F.col("target") - F.col("times") * F.col("source_size"))
                  .withColumn("below", F.lit(0).cast("long")), "thresholds")
    within = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    for level in count(1):
        shift = HASH_BITS - level * LEVEL_BITS
        above = shift + LEVEL_BITS
        open_ = state.where("budget > 0").select(F.col("source").alias("of"), "budget", "below")
        # One row for each source and bucket of the range still open.
        sums = (sizes.join(open_, F.col("source").eqNullSafe(F.col("of"))
                           & (F.shiftright("place", above) == F.shiftright("below", above)))
                .groupBy("source", F.shiftright("place", shift).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("n"),
                     F.first("budget").alias("budget")))
        cut = (sums.withColumn("upto", F.sum("size").over(within)).where("upto > budget")
               .groupBy(F.col("source").alias("of"))
               .agg(F.min(F.struct("bucket", "size", "upto", "n")).alias("cut")))
        last = shift == 0
        joined = state.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
        rest = F.col("budget") - F.col("cut.upto") + F.col("cut.size")
        single = (F.col("cut.n") == 1) | F.lit(last)
        start = F.shiftleft(F.col("cut.bucket"), shift)
        whole = single & (rest * 2 >= F.col("cut.size"))
        state = saved(joined.select(
            "source", "source_size", "target", "times",
            F.when(F.col("cut").isNull(), F.when(F.col("budget") > 0, 0).otherwise(F.col("budget")))
            .when(single, 0).otherwise(rest).cast("double").alias("budget"),
            F.when(F.col("cut").isNull(), F.when(F.col("budget") > 0, F.shiftleft(F.shiftright("below", above) + 1, above))
                   .otherwise(F.col("below")))
            .when(whole, start + F.shiftleft(F.lit(1).cast("long"), shift)).otherwise(start).alias("below")),
            "thresholds")
        if last or state.where("budget > 0").isEmpty():
            return state.drop("budget")


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          source_column: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the
    document, 0 to ``MOST_TIMES``) to the documents.

    A null source is a source of its own. Documents without words have size 0. Rows that
    repeat an id are taken or left together. An empty table gives an empty result. Columns of
    the added names are replaced.
    """
    narrow = saved(docs.select(F.col(source_column).alias("source"), text_size(text_column).alias("size"),
                               _place(id_column).alias("place")), "sizes")
    limits = thresholds(narrow, source_targets(narrow)).withColumnsRenamed(
        {"source": "_source", "times": "_times", "below": "_below"})
    docs = docs.drop("size", "source_size", "target", "copies")
    return (docs.join(limits, docs[source_column].eqNullSafe(F.col("_source")))
            .withColumn("size", text_size(text_column))
            .withColumn("copies", F.col("_times") + (_place(id_column) < F.col("_below")).cast("int"))
            .drop("_source", "_times", "_below"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """Every document as often as the mix takes it, with the columns of ``docs`` only."""
    own = lambda name: f"_own_{name}"
    found = mixed(docs.withColumnsRenamed({c: own(c) for c in docs.columns}),
                  own(id_column), own(text_column), own(source_column))
    return (found.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select(*(F.col(own(c)).alias(c) for c in docs.columns)))
