"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words.  A document's expected copies are its
source's target divided by the source's words; their running sum, shifted by one
random offset, crosses whole numbers, and each crossing takes the document once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.llm.numbering import numbered
from lakeprep.llm.text import packed, unpacked, word_count
from lakeprep.session import cut_lineage, load, prepare

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
SEED = 17
# Random offsets tried for each source; the one that comes closest to the target is kept.
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in order of their code points,
    null last, take ``weights`` in turn and share all words by weight.  A target
    stops at ``most`` times its source's size, and the sources below their limit
    share the excess by weight.  Works on one row per source.
    """
    alphabetical = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(alphabetical) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", F.col("source_size") * float(most))
    # Sources reach their limits in order of limit per weight.  A source is at its limit
    # if its share of what those before it leave would exceed it.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source below its limit sets the level of all that follow; theirs are lower.
    open_level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(open_level * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _copies(offset: Column) -> Column:
    """Whole numbers crossed by the running sum of expected copies at this document."""
    rate = F.try_divide(F.col("target"), F.col("source_size"))
    crossed = F.floor((F.col("position") + 1) * rate + offset) - F.floor(F.col("position") * rate + offset)
    return F.coalesce(F.least(crossed, F.ceil(rate)), F.lit(0))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Returns one row for each
    distinct combination with ``n_rows``, ``source_size``, ``target`` and
    ``copies``; repeated rows are taken alike.  Documents are ordered by size, so
    the words taken differ from the target by at most the largest document.
    """
    units = cut_lineage(docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("n_rows")).alias("size")), weights, most)
    placed = numbered(units, ["source"], ["size", "doc_id"], "position")
    sources = targets.select(F.col("source").alias("_source"), "source_size", "target")
    aimed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / float(1 << 20) for i in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(_copies(u) * F.col("size") * F.col("n_rows")) - F.first("target")).alias("by"), F.first(u).alias("offset")) for u in offsets]
    best = aimed.groupBy("source").agg(F.array_min(F.array(*missed))["offset"].alias("offset")).withColumnRenamed("source", "_source")
    return aimed.join(best, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "n_rows", "source_size", "target", _copies(F.col("offset")).alias("copies")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns unchanged.

    A null text counts no words; null sources form one source.
    """
    rows = packed(docs).withColumns({"doc_id": F.col("row")["doc_id"], "source": F.col("row")["source"], "size": word_count(F.col("row")["text"])})
    plan = plan_mix(rows.select("doc_id", "source", "size"), weights, most, seed).filter("copies > 0")
    taken = plan.select(*[F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "size")], "copies")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    repeated = rows.join(taken, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return unpacked(repeated)


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every row of ``documents``: its size, its source's target and the words taken."""
    prepare(spark)
    docs = load(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mix(docs).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
