"""Sharding through fixed virtual slots.

Documents hash into a fixed number of slots by their text, and a small versioned table
maps slots to shards.  Rebalancing edits that table: a slot moves with all its documents,
and the hash of a document never changes.  Copies of a text stay together unless they
outweigh a whole shard.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.numbering import numbered
from lakeprep.llm.text import packed, unpacked
from lakeprep.session import cut_lineage, load, new_run_id, prepare, shared_dir

SLOTS = 4096
SHARDS = 24
# A text whose copies hold more than this part of all bytes has a slot of its own, so there are
# fewer than 500 such slots.  Their numbers follow the fixed ones and depend on the text alone.
HEAVY_PART = 1 / 500
_OWN_SLOTS = 1 << 30
ROW_OVERHEAD = 8


def _digest(text: Column) -> dict[str, Column]:
    return {
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD,
        "text_key": F.xxhash64(text),
    }


def assign_slots(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot`` to rows with ``doc_id``, ``size`` and ``text_key``.

    Equal texts share a slot, which keeps copies together.  Only if they hold more bytes
    than a shard's fair share are they dealt over all slots, by document id.
    """
    whole = docs.agg(F.sum("size").alias("all_bytes"))
    splits = (F.col("rows") > 1) & (F.col("bytes") * shards > F.col("all_bytes"))
    heavy = (
        docs.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .join(F.broadcast(whole)).filter(F.col("bytes") > F.col("all_bytes") * HEAVY_PART).select("text_key", splits.alias("splits"))
    )
    own = F.lit(slots) + F.pmod(F.xxhash64("text_key"), F.lit(_OWN_SLOTS))
    slot = F.when(F.col("splits"), F.pmod(F.xxhash64("text_key", "doc_id"), F.lit(slots))).when(~F.col("splits"), own).otherwise(F.pmod("text_key", F.lit(slots)))
    return docs.join(F.broadcast(heavy), "text_key", "left").withColumn("virtual_slot", slot.cast("int")).drop("splits")


def slot_map(slot_sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.01, slots: int = SLOTS) -> DataFrame:
    """Map every slot to a shard: ``version``, ``slot``, ``shard``.

    ``slot_sizes`` has ``virtual_slot`` and ``bytes``.  Slots are placed from the
    largest down.  A slot of a ``previous`` map stays where it is while its shard
    keeps below the mean plus ``slack``; every other slot goes to the emptiest
    shard.  The fold runs over the fixed slots and those of heavy texts, fewer than 5,000
    values whatever the size of the corpus.
    """
    every = slot_sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot")).union(slot_sizes.select("virtual_slot")).distinct()
    old = every.select(F.col("virtual_slot").alias("slot"), F.lit(None).cast("int").alias("old"), F.lit(0).alias("version")) if previous is None else previous.select("slot", F.col("shard").alias("old"), "version")
    sizes = every.join(slot_sizes, "virtual_slot", "left").join(old, F.col("virtual_slot") == F.col("slot"), "left")
    item = F.struct(F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), (-F.col("virtual_slot")).alias("order"), "old")
    table = sizes.agg(F.reverse(F.array_sort(F.collect_list(item))).alias("items"), F.sum(item["bytes"]).alias("total"), F.coalesce(F.max("version"), F.lit(0)).alias("version"))
    fair = F.col("total") / shards * (1 + slack)

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        stays = (slot["old"] < shards) & (F.get(loads, slot["old"]) + slot["bytes"] <= fair)
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        shard = F.when(stays, slot["old"]).otherwise(emptiest)
        filled = F.transform(loads, lambda load, i: F.when(i == shard, load + slot["bytes"]).otherwise(load))
        return F.struct(filled.alias("loads"), F.array_append(state["placed"], F.struct((-slot["order"]).alias("slot"), shard.alias("shard"))).alias("placed"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<struct<slot:int,shard:int>>").alias("placed"))
    placed = table.select((F.col("version") + 1).alias("version"), F.aggregate("items", start, place, lambda state: state["placed"]).alias("placed"))
    return placed.select("version", F.inline("placed"))


def store_map(mapping: DataFrame, folder: str) -> DataFrame:
    """Write a map as the next version below ``folder`` and read it back."""
    path = f"{folder}/map={new_run_id()}"
    mapping.coalesce(1).write.parquet(path)
    return mapping.sparkSession.read.parquet(path)


def latest_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The highest version of the maps stored below ``folder``, if there is one."""
    try:
        maps = spark.read.schema("version int, slot int, shard int, map string").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = maps.agg(F.max(F.struct("version", "map")).alias("last")).first()["last"]
    return None if last is None else maps.filter((F.col("version") == last["version"]) & (F.col("map") == last["map"])).drop("map")


def _sharded(keyed: DataFrame, shards: int, maps: str | None = None) -> DataFrame:
    """Rows with ``virtual_slot`` and ``shard``, through a stored map."""
    slotted, spark = assign_slots(keyed, shards), keyed.sparkSession
    previous = latest_map(spark, maps) if maps else None
    sizes = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    mapping = store_map(slot_map(sizes, shards, previous), maps or shared_dir(spark, "slot_maps"))
    return slotted.join(F.broadcast(mapping.select(F.col("slot").alias("virtual_slot"), "shard")), "virtual_slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS, maps: str | None = None) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard``; shards hold nearly equal bytes.

    ``maps`` is the folder with the slot maps of this corpus.  Its latest map is edited
    and stored there as the next version, so a grown corpus moves few documents.
    Without it, slots are dealt anew.
    Null texts weigh only the row's overhead and are dealt like any other text.
    """
    text = F.col("row")["text"]
    keyed = packed(docs).withColumns({"doc_id": F.col("row")["doc_id"], **_digest(text)})
    return unpacked(_sharded(keyed, shards, maps), "virtual_slot", "shard")


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every row of ``documents``, and its place within the shard."""
    prepare(spark)
    text = F.col("text")
    docs = load(spark, base_dir, "documents").select("doc_id", F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), *[v.alias(k) for k, v in _digest(text).items()])
    placed = numbered(_sharded(cut_lineage(docs), SHARDS), ["shard"], ["virtual_slot", "doc_id"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
