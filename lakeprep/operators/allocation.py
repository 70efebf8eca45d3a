"""First-come stock allocation.

Requests for one item are served in arrival order: a request is granted whole
when the remaining stock covers it, refused as ``too_few`` when it does not,
and ``out_of_stock`` once nothing is left.  A refused request uses no stock,
so a later, smaller request can still be granted; no running sum expresses
that, so part of the rule runs as an ordered scan.

The scan only ever sees a bounded number of rows per item (see
:func:`allocate_stock`): a few times the item's stock, whatever its demand.
It streams Arrow batches of rows sorted by (item, arrival), carrying the
remaining stock from batch to batch, and jumps from grant to grant with
vectorized NumPy searches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeprep.session import cut_lineage

GRANTED, TOO_FEW, OUT_OF_STOCK = "granted", "too_few", "out_of_stock"
# monotonically_increasing_id keeps the partition above these bits.
_ROW_BITS = 33


def _scan_in_order(ordered: DataFrame, item: str) -> DataFrame:
    """Stream rows sorted by (item, arrival) through the sequential rule; the
    starting stock of an item is its ``__stock`` and quantities are ``__qty``.
    Adds ``status`` and ``stock_left``."""
    in_cols = ordered.columns
    out_schema = StructType(
        [*ordered.schema.fields, StructField("status", StringType()), StructField("stock_left", LongType())]
    )
    item_index = in_cols.index(item)
    qty_index = in_cols.index("__qty")
    stock_index = in_cols.index("__stock")

    def scan(batches):
        # Self-contained so it is shipped to workers by value.
        import numpy as np
        import pyarrow as pa

        block = 1024
        current_item = None
        remaining = 0
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            items = np.asarray(batch.column(item_index).to_pylist(), dtype=object)
            q = batch.column(qty_index).to_numpy(zero_copy_only=False).astype(np.int64)
            s0 = batch.column(stock_index).to_numpy(zero_copy_only=False).astype(np.int64)
            status = np.empty(m, dtype=object)
            left = np.empty(m, dtype=np.int64)
            changes = np.flatnonzero(items[1:] != items[:-1]) + 1
            bounds = [0, *changes.tolist(), m]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if items[a] != current_item:
                    current_item, remaining = items[a], int(s0[a])
                seg = q[a:b]
                granted_qty = np.zeros(b - a, dtype=np.int64)
                p = 0
                while p < b - a and remaining > 0:
                    hit = -1
                    while p < b - a:
                        found = np.flatnonzero(seg[p : p + block] <= remaining)
                        if found.size:
                            hit = p + int(found[0])
                            break
                        p += block
                    if hit < 0:
                        break
                    granted_qty[hit] = seg[hit]
                    remaining -= int(seg[hit])
                    p = hit + 1
                used = np.cumsum(granted_qty)
                after = remaining + int(used[-1]) - used
                before = after + granted_qty
                st = np.where(before <= 0, OUT_OF_STOCK, TOO_FEW).astype(object)
                st[granted_qty > 0] = GRANTED
                status[a:b] = st
                left[a:b] = after
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(status.tolist(), pa.string()), pa.array(left, pa.int64())],
                schema=pa.schema(
                    list(batch.schema) + [pa.field("status", pa.string()), pa.field("stock_left", pa.int64())]
                ),
            )

    return ordered.mapInArrow(scan, out_schema)


def allocate_stock(
    requests: DataFrame,
    stock: DataFrame,
    item: str,
    qty: str,
    order: Sequence[str],
    key: Sequence[str],
    stock_col: str = "stock",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``status`` and ``stock_left`` (remaining after the request) to every
    request.  ``stock`` has one row per item with its starting ``stock_col``;
    requests for items without a stock row are dropped.  ``order`` is the
    arrival order and ``key`` identifies a request; quantities are at least 1.

    Requests are dealt out once in ranges of item and arrival, so an item of any
    demand spreads over many chunks.  Whatever spans chunks is carried by one sum
    per item and chunk:

    1. The running demand shows the first refusal of each item and ``r``, the
       stock left at that moment.  All requests before it are granted.
    2. After it, only requests with ``qty <= r`` can be granted, and of those
       with quantity ``v`` only the first ``r // v`` (while stock covers ``v``
       every such request is granted, and grants total at most ``r``).  At most
       ``r * (1 + ln r)`` candidates per item remain; they are scanned in order.
    3. The running sum of granted units gives every request its remaining stock.
    """
    arrival = [item, *dict.fromkeys([*order, *key])]
    start = stock.select(F.col(item), F.col(stock_col).cast("bigint").alias("__stock"))
    rows = requests.join(start, item, "inner").withColumn("__qty", F.col(qty).cast("bigint"))
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    dealt = rows.repartitionByRange(n, *arrival).sortWithinPartitions(*arrival).withColumn("__at", F.monotonically_increasing_id())
    ranged = cut_lineage(dealt).withColumn("__chunk", F.shiftright("__at", _ROW_BITS))
    chunk = [item, "__chunk"]
    inside = Window.partitionBy(*chunk).orderBy("__at")
    earlier = Window.partitionBy(item).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)

    sums = ranged.groupBy(*chunk).agg(F.sum("__qty").alias("__asked"), F.first("__stock").alias("__stock"))
    chunks = cut_lineage(sums.withColumn("__before", F.coalesce(F.sum("__asked").over(earlier), F.lit(0))))
    crossing = chunks.filter("__before <= __stock AND __before + __asked > __stock").select(*chunk, "__before")
    used = F.col("__before") + F.sum("__qty").over(inside)
    refusal = cut_lineage(
        ranged.join(crossing, chunk)
        .withColumn("__used", used)
        .filter("__used > __stock")
        .groupBy(item)
        .agg(F.min(F.struct("__at", F.expr("__stock - __used + __qty").alias("r"))).alias("__first"))
        .select(item, F.col("__first.__at").alias("__refused"), F.col("__first.r").alias("__rest"))
    )

    later = ranged.join(refusal, item).filter("__at > __refused AND __qty <= __rest").withColumn("__most", F.expr("__rest DIV __qty"))
    alike = [item, "__qty", "__chunk"]
    seen = F.coalesce(F.sum("__n").over(Window.partitionBy(item, "__qty").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = later.groupBy(*alike).agg(F.count("*").alias("__n"), F.first("__most").alias("__limit")).withColumn("__seen", seen)
    candidates = (
        later.join(counts.filter("__seen < __limit").select(*alike, "__seen"), alike)
        .withColumn("__nth", F.col("__seen") + F.row_number().over(Window.partitionBy(*alike).orderBy("__at")))
        .filter("__nth <= __most")
        .select(*chunk, "__at", "__qty", F.col("__rest").alias("__stock"))
    )
    scanned = _scan_in_order(candidates.repartition(item).sortWithinPartitions(item, "__at"), item)
    late = cut_lineage(scanned.filter(F.col("status") == GRANTED).select(*chunk, "__at", "__qty"))

    # Units granted before each chunk: those of the opening run, then the late ones.
    opening = F.when(F.col("__stock") >= 0, F.least("__before", F.col("__stock") - F.col("__rest"))).otherwise(0)
    starts = (
        chunks.join(refusal, item, "left")
        .join(late.groupBy(*chunk).agg(F.sum("__qty").alias("__late")), chunk, "left")
        .select(*chunk, "__refused", (opening + F.coalesce(F.sum("__late").over(earlier), F.lit(0))).alias("__given"))
    )
    early = (F.col("__stock") >= 0) & (F.col("__refused").isNull() | (F.col("__at") < F.col("__refused")))
    granted = F.coalesce(F.col("__is_late"), early, F.lit(False))
    known = ranged.join(starts, chunk).join(late.select("__at", F.lit(True).alias("__is_late")), "__at", "left").withColumn("__granted", granted)
    left = F.col("__stock") - F.col("__given") - F.sum(F.when(F.col("__granted"), F.col("__qty")).otherwise(0)).over(inside)
    status = F.when(F.col("__granted"), GRANTED).when(F.col("stock_left") <= 0, OUT_OF_STOCK).otherwise(TOO_FEW)
    return known.withColumn("stock_left", left).select(*requests.columns, status.alias("status"), "stock_left")
