"""Mix a corpus's sources to target weights by Pareto order sampling.

Sizes are word counts.  The sources' targets share out the size of the whole corpus by
weight; no source is asked for more than a few times what it has, and what it can't give
is shared out again among the others.  Every document is taken as often as its source's
target holds the source's size.  What is left of the target comes from a sample: documents
are ranked by random odds divided by inclusion odds and taken in that order until the words
are reached, then one more document closes the gap.

Inclusion odds are equal within a source, or grow with a document's length (``long_texts``).
Random odds come from a hash of the document's id, so reruns agree.  The result for a
document follows from its own row and its source's row in a small plan, so no source's
documents are gathered or ordered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sinks.staging import saved

#: The most copies that a mix takes of a document.
MOST_COPIES = 3
#: Ranges of the rank in which a source's words are added up before the last range is looked into.
RANGES = 4096


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def rank(key: Column, favor: Column, seed: int = 0) -> Column:
    """A document's place between 0 and 1 in its source's sampling order.

    It is ``odds / (1 + odds)`` of the random odds over ``favor``, by which a document's
    inclusion odds exceed those of its source.
    """
    draw = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return draw / (draw + favor * (1 - draw))


def long_texts() -> Column:
    """Inclusion odds that grow with the root of a text's length in bytes, for ``favor`` of ``mix``."""
    return F.sqrt(1 + F.coalesce(F.octet_length("text"), F.lit(0)))


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``weight``, ``source_size``.

    With sources in order of how soon they reach their limit, the size given per unit of
    weight is the highest of the levels that each would have if all before it were full.
    Sources of weight 0 get none.
    """
    limit = F.col("source_size") * most
    ordered = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "source")
    before, every = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = F.try_divide(left, F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    share = F.least(limit.cast("double"), F.max("__level").over(every) * F.col("weight"))
    return (
        sizes.withColumn("__level", level)
        .withColumn("target", F.when(F.col("weight") > 0, share).otherwise(0.0))
        .drop("__level")
    )


def mixing_plan(documents: DataFrame, weights: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its size and target, whole copies, and where its sample ends.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``rank``; ``weights`` has ``source``
    and ``weight``.  Sources are matched null to null; one without weight gets none.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.withColumnRenamed("source", "__source")
    weighed = sizes.join(weights, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(weighed, most).withColumn("copies", F.floor(share))
    plan = plan.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    plan = saved(plan.withColumnRenamed("source", "__source"), "plan")
    same = F.col("source").eqNullSafe(F.col("__source"))

    in_range = documents.withColumn("range", F.floor(F.col("rank") * RANGES))
    sums = in_range.groupBy("source", "range").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    # The last range that the sample enters; what it still needs there is "rest" less "before".
    last = sums.withColumn("before", so_far).join(plan, same).where("before <= rest")
    last = last.groupBy("source").agg(F.max_by(F.struct("range", "before", "rest"), "range").alias("last"))
    last = saved(last.select(F.col("source").alias("__source"), "last.*").withColumnRenamed("range", "__range"), "ranges")
    entered = in_range.join(last, same & (F.col("range") == F.col("__range")))
    total = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id"))
    ends = entered.withColumn("words", F.col("before") + total).where("words <= rest").groupBy("source")
    end = F.max(F.struct("rank", "doc_id", "words"))
    ends = ends.agg(end.alias("end")).select(F.col("source").alias("__s"), "end")
    plan = plan.join(last.select(F.col("__source").alias("__l"), "__range", "before"), F.col("__source").eqNullSafe(F.col("__l")), "left")
    plan = plan.join(ends, F.col("__source").eqNullSafe(F.col("__s")), "left").drop("__l", "__s")
    # A sample that takes nothing from its last range ends where that range begins.
    plan = plan.select(
        "__source", "source_size", "target", "copies",
        F.coalesce("end.rank", F.col("__range") / RANGES, F.lit(0.0)).alias("end_rank"),
        F.col("end.doc_id").alias("end_id"),
        (F.col("rest") - F.coalesce("end.words", "before", F.lit(0))).alias("gap"),
    )
    plan = saved(plan, "plan")
    outside = documents.join(plan, same & ~_sampled()).where("size > 0 AND abs(gap - size) < gap")
    closest = F.min_by("doc_id", F.struct(F.abs(F.col("gap") - F.col("size")), "rank", "doc_id"))
    last_one = outside.groupBy("source").agg(closest.alias("last_id")).withColumnRenamed("source", "__s")
    return saved(plan.join(last_one, F.col("__source").eqNullSafe(F.col("__s")), "left").drop("__s"), "plan")


def _sampled(document: str = "", plan: str = "") -> Column:
    """Whether a document ranks within its source's sample; the arguments come before the column names."""
    rank, end = F.col(f"{document}rank"), F.col(f"{plan}end_rank")
    at_end = (rank == end) & (F.col("doc_id") <= F.col(f"{plan}end_id"))
    return (rank < end) | F.coalesce(at_end, F.lit(False))


def mix(
    documents: DataFrame, weights: DataFrame, most: int = MOST_COPIES, seed: int = 0, favor: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row of ``documents``.

    ``copies`` is how often the mix takes the document, 0 to ``most``.  ``favor`` multiplies
    a document's inclusion odds within its source.  A null text has size 0.  Rows repeated
    under one doc_id are taken alike, and so are rows without doc_id.  Columns of
    ``documents`` with the new names are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    words, odds = n_words(F.col("text")), F.lit(1.0) if favor is None else favor
    sizes = documents.select("doc_id", "source", words.alias("size"), rank(F.col("doc_id"), odds, seed).alias("rank"))
    plan = mixing_plan(saved(sizes, "sizes"), weights, most).select(F.struct("*").alias("__plan"))
    given = documents.drop(*new)
    sized = given.withColumn("size", words).withColumn("__rank", rank(F.col("doc_id"), odds, seed))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("__plan.__source")), "left")
    extra = _sampled("__", "__plan.") | F.coalesce(F.col("doc_id") == F.col("__plan.last_id"), F.lit(False))
    copies = F.least(F.col("__plan.copies") + extra.cast("bigint"), F.lit(most)).cast("int")
    return joined.select(
        *given.columns, "size", "__plan.source_size", "__plan.target", F.coalesce(copies, F.lit(0)).alias("copies")
    )


def cycled_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, ... for the sources by code point, null last."""
    sources = documents.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % cycle + 1).alias("weight"))
