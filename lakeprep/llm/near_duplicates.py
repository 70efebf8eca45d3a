"""Near duplicates: MinHash bands find candidates, and sequential tests confirm them.

Texts with equal sets of word shingles form one node.  Nodes that agree in a band of
their signatures are candidates.  A pair's signatures are compared a batch at a time
and the pair is dropped once its similarity is all but surely too low; the shingle
sets of the survivors are compared in full.

A bucket of candidates never becomes rows of all its pairs.  First each node is compared
with the most central one of its bucket, which joins nearly all copies.  In buckets that
still hold several components, the nodes outside the largest one are compared with the
rest in blocks of arrays, which return at most one link for each node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.components import connected
from lakeprep.llm.hashing import hashed_words, odd_numbers, scrambled, small_batches
from lakeprep.llm.text import packed, unpacked
from lakeprep.session import cut_lineage, load, prepare

SHINGLE = 5
# Usual part of their shingles that near duplicates share, in whole hundredths.
SIMILAR = 0.85
BANDS, ROWS = 24, 6
# A pair is given up when its chance to be similar enough falls below this.
MISS = 1e-6
BATCH = 16
# Nodes of one side of an array comparison, and shingles that it counts at a time.
BLOCK = 256
COLUMNS = 4096


def shingle_hashes(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text, repeats included, and their bounds.

    A text of fewer words is one shingle; one without words has none.
    """
    words, bounds = hashed_words(texts)
    sizes, factors = np.diff(bounds), odd_numbers(length, 2)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for step, factor in enumerate(factors):
        grams += padded[step : step + len(words)] * factor
    keep = np.ones(len(words), bool)
    for step in range(1, length):
        keep[bounds[1:][sizes >= step] - step] = False
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    for i in short:
        own = words[bounds[i] : bounds[i + 1]]
        grams[bounds[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        keep[bounds[i]] = True
    return scrambled(grams[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _set_key(own: np.ndarray) -> np.uint64:
    """Hash of a set of distinct shingle hashes."""
    return scrambled((own * (own | np.uint64(1))).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hash, signature and band keys of every text."""
    factors, combine = odd_numbers(BANDS * ROWS, 3), odd_numbers(ROWS, 4)
    for batch in small_batches(batches):
        grams, bounds = shingle_hashes(batch.column("text"))
        full = np.flatnonzero(np.diff(bounds))
        sizes, keys = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
        for i in full:
            own = np.unique(grams[bounds[i] : bounds[i + 1]])
            sizes[i], keys[i] = len(own), _set_key(own)
        least = np.zeros((batch.num_rows, BANDS * ROWS), np.uint32)
        if len(full):
            for i, factor in enumerate(factors):
                least[full, i] = np.minimum.reduceat(grams * factor, bounds[full]) >> np.uint64(32)
        bands = scrambled((least.reshape(-1, BANDS, ROWS) * combine).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        has = np.diff(bounds) > 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(keys.view(np.int64), mask=~has),
                _lists(bands[has].reshape(-1), np.concatenate([[0], np.cumsum(has * BANDS)])), pa.array([row.tobytes() for row in least], pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "node", "bands", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingle hashes of every node, from rows that have its document id."""
    for batch in small_batches(batches):
        grams, bounds = shingle_hashes(batch.column("text"))
        own = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        # Ids can repeat with other texts.
        right = [i for i, node in enumerate(batch.column("node").to_pylist()) if len(own[i]) and _set_key(own[i]).view(np.int64) == node]
        own = [own[i] for i in right]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(pa.array(right, pa.int64())), _lists(np.concatenate([*own, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, own)]))], names=["node", "shingles"]
        )


def least_matches(similar: float, miss: float, batch: int, total: int) -> list[int]:
    """Fewest equal values, after each batch, at which a pair may still be similar.

    With every similarity equally likely beforehand, ``m`` of ``n`` equal values make
    the similarity Beta(m + 1, n - m + 1) distributed; a pair stays while the chance
    that it reaches ``similar`` is at least ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above, limits = grid >= similar, []
    for n in range(batch, total + 1, batch):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        limits.append(int(np.argmax(weight[:, above].sum(axis=1) / weight.sum(axis=1) >= miss)))
    return limits


def _plausible(batches: Iterator[pa.RecordBatch], similar: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures stay above the limit in every batch of values."""
    limits = least_matches(similar, MISS, BATCH, BANDS * ROWS)
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for c in ("sign_a", "sign_b"))
        alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for i, limit in enumerate(limits):
            part = slice(i * BATCH, (i + 1) * BATCH)
            equal[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
            alive = alive[equal[alive] >= limit]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """The candidate pairs ``a``, ``b`` whose shingle sets are similar enough."""

    def with_both(rows: DataFrame, of: DataFrame, column: str, name: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(of.select(F.col("node").alias(side), F.col(column).alias(f"{name}_{side}")), side)
        return rows

    likely = with_both(pairs, nodes, "signature", "sign").select("a", "b", "sign_a", "sign_b").mapInArrow(lambda batches: _plausible(batches, similar), "a long, b long")
    both = with_both(likely, sets, "shingles", "set")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.withColumn("common", common).filter(100 * F.col("common") >= round(100 * similar) * (F.size("set_a") + F.size("set_b") - F.col("common"))).select("a", "b")


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key``, across batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(np.diff(keys)) + 1
        if waiting and len(keys) and waiting[-1].column(key)[0].as_py() != keys[0]:
            cuts = np.concatenate([[0], cuts])
        at = 0
        for cut in cuts:
            yield pa.Table.from_batches([*waiting, batch.slice(at, cut - at)])
            waiting, at = [], cut
        if at < batch.num_rows:
            waiting.append(batch.slice(at))
    if waiting:
        yield pa.Table.from_batches(waiting)


def common_shingles(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many values each two of the sets have in common."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column, common = owner[order], column[order], np.zeros((count, count), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((count, COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    return common


def _block_links(batches: Iterator[pa.RecordBatch], similar: float) -> Iterator[pa.RecordBatch]:
    """Links that join the components within each block of candidates."""
    limits, found = least_matches(similar, MISS, BATCH, BANDS * ROWS), []
    for group in _groups(batches, "block"):
        rows = group.combine_chunks()
        nodes, parts = rows["node"].to_numpy(), rows["component"].to_numpy()
        signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(len(nodes), -1)
        left, right = np.nonzero(np.triu(parts[:, None] != parts, 1))
        equal = np.zeros(len(left), np.int16)
        for i, limit in enumerate(limits):
            equal += (signs[left, i * BATCH : (i + 1) * BATCH] == signs[right, i * BATCH : (i + 1) * BATCH]).sum(axis=1, dtype=np.int16)
            stay = equal >= limit
            left, right, equal = left[stay], right[stay], equal[stay]
        if not len(left):
            continue
        sets = rows["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        common = common_shingles(sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))[left, right].astype(np.int64)
        linked = 100 * common >= round(100 * similar) * (sizes[left] + sizes[right] - common)
        root = {part: part for part in parts.tolist()}
        for a, b in zip(left[linked].tolist(), right[linked].tolist(), strict=True):
            x, y = parts[a].item(), parts[b].item()
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((nodes[a], nodes[b]))
    links = np.array(found, np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _central_pairs(buckets: DataFrame) -> DataFrame:
    """Every node with the node of its bucket that shares the most buckets."""
    reach = buckets.groupBy("node").agg(F.count("*").alias("reach"))
    central = buckets.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    pairs = buckets.join(central, "bucket").filter("node != leader")
    return pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _blocks(buckets: DataFrame) -> DataFrame:
    """Places of nodes in the blocks to compare: ``block``, ``node``, ``component``.

    ``buckets`` has ``bucket``, ``node`` and ``component``.  Nodes outside the largest
    component of their bucket fill its first blocks and meet every block; nodes
    inside it meet only those.
    """
    parts = buckets.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).filter(F.col("n") > F.col("main.n"))
    few = F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int")
    counted = sizes.select("bucket", F.col("main.component").alias("main"), few.alias("few"), F.ceil(F.col("main.n") / BLOCK).cast("int").alias("many"))
    placed = buckets.join(counted, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    at = F.when(F.col("outside"), F.pmod(F.xxhash64("node"), F.col("few"))).otherwise(F.col("few") + F.pmod(F.xxhash64("node"), F.col("many")))
    met = F.sequence(F.lit(0), F.when(F.col("outside"), F.col("few") + F.col("many")).otherwise(F.col("few")) - 1)
    both = placed.withColumn("at", at).withColumn("met", F.explode(met))
    return both.select(F.xxhash64("bucket", F.least("at", "met"), F.greatest("at", "met")).alias("block"), "node", "component")


def near_duplicate_nodes(docs: DataFrame, similar: float = SIMILAR) -> tuple[DataFrame, DataFrame]:
    """Rows with their node, and the component of every node that has a link.

    ``docs`` has ``doc_id`` and ``text``.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = cut_lineage(keyed.mapInArrow(_signed, "doc_id long, text_key long, n_shingles long, node long, bands array<long>, signature binary"))
    nodes = signed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("one"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    places = nodes.select("node", F.explode("bands").alias("bucket"))
    # Bands that gather the same nodes are compared once.
    gathered = places.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("who")).filter("n > 1")
    buckets = cut_lineage(places.join(gathered.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket"))

    wanted = cut_lineage(nodes.select("node", "one", "signature").join(buckets.select("node").distinct(), "node"))
    own = docs.select("doc_id", "text").join(wanted.select("node", F.col("one").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = cut_lineage(own.select("node", "text").mapInArrow(_sets, "node long, shingles array<long>").dropDuplicates(["node"]))

    links = cut_lineage(_links(_central_pairs(buckets), wanted, sets, similar))
    joined = buckets.join(connected(links, "a", "b"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    content = _blocks(cut_lineage(joined)).join(wanted.select("node", "signature"), "node").join(sets, "node")
    ordered = content.select("block", "node", "component", "signature", "shingles").repartition("block").sortWithinPartitions("block")
    more = ordered.mapInArrow(lambda batches: _block_links(batches, similar), "a long, b long")
    return signed.select("doc_id", "text_key", "n_shingles", "node"), connected(links.union(more), "a", "b")


def group_documents(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """For every row: ``doc_id``, ``text_key``, ``n_shingles``, ``node``, ``group`` and ``component_id``.

    ``component_id`` is the smallest document id that links reach.  Texts without
    words have no group and are linked with nothing; null ids belong to the group of
    their text.
    """
    rows, components = near_duplicate_nodes(docs, similar)
    grouped = rows.join(components, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return grouped.join(first, "group", "left").select("doc_id", "text_key", "n_shingles", "node", "group", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with its columns unchanged.

    The row with the smallest document id stays, and only one of repeated rows.
    Texts without words are no duplicates and all stay.
    """
    groups = group_documents(docs, similar)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    one_each = groups.filter("group is not null").groupBy("group").agg(first.alias("first")).select("group", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    text = F.col("row")["text"]
    rows = packed(docs).withColumn("wordless", ~F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    same = F.col("row")["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key"))
    with_words = rows.filter("not wordless").join(one_each, same).dropDuplicates(["group"])
    return unpacked(with_words.select("row").union(rows.filter("wordless").select("row")))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near duplicates of every row of ``documents``."""
    prepare(spark)
    groups = group_documents(load(spark, base_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
