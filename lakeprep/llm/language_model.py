"""A hierarchical Pitman-Yor language model of word pairs, trained and applied on the cluster.

For every word there is a restaurant of the words that followed it; all of these
restaurants share one parent.  How customers sit at tables is sampled by Gibbs sweeps
in Spark's partitions, and the tables of several samples are averaged.  In the parent
each new table serves a new word, so every word has exactly one table there.

Every word has a restaurant and a dish of its own, however rare it is and however large
the corpus; all words never seen count as one.  The most frequent words, at most
``KNOWN``, are sent to every task.  The others, and all pairs, stay distributed, packed
into buckets of about ``BUCKET`` tokens, and texts are sent to them to be scored.  The
bucket of a rare word has all pairs that it is in.

A text's score is a sum: each token adds its word's log-chance as a new dish plus what
its own restaurant gives to new dishes, and each pair that was seen adds what it gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.hashing import scrambled, small_batches, stretches, text_bytes, word_hashes, word_places
from lakeprep.session import cut_lineage, load, prepare

# At most so many words, and pairs of them, are sent to every task.
KNOWN = 250_000
BUCKET = 2_000_000
DISCOUNT, STRENGTH = 0.8, 1.0
# The parent is counted anew after each round; in a round every restaurant has all these sweeps.
ROUNDS, BURN_IN, SAMPLES, SEED = 2, 2, 3, 11
# The token after the last word.
END = np.uint64(1)
# What a packet of keys holds, or what a sum belongs to.
PAIRS, WORDS, TEXTS, GUESTS = 0, 1, 2, 3
CONTEXT, DISH, PAIR, ALL = 0, 1, 2, 3


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and the bounds of the texts.

    Each text ends in one ``END`` token, also if it is null or has no words.
    """
    data, ends = text_bytes(texts)
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, stop in stretches(data, ends):
        starts, stops = word_places(data, ends, at, stop)
        places.append(starts)
        hashes.append(word_hashes(data, starts, stops, at, stop))
    bounds = np.searchsorted(np.concatenate(places), ends)
    return np.insert(np.concatenate(hashes), bounds[1:], END), bounds + np.arange(len(bounds))


def _find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted ``among``; its length for values not in it."""
    at = np.searchsorted(among, values)
    inside = np.flatnonzero(at < len(among))
    at[inside[among[at[inside]] != values[inside]]] = len(among)
    return at


def _merged(keys: np.ndarray, counts: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, the sums of their counts, and the other values of each."""
    if not len(keys):
        return [keys, counts, *others]
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[starts], np.add.reduceat(counts, starts), *[column[order[starts]] for column in others]]


def _pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit values, with their lowest bytes first, then the next ones."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packets: pa.ChunkedArray) -> np.ndarray:
    """The values of all packets, one after the other."""
    parts = [np.zeros(0, np.int64)]
    for packet in filter(None, packets.to_pylist()):
        data = pa.decompress(packet[8:], int.from_bytes(packet[:8], "little"), "zstd")
        parts.append(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())
    return np.concatenate(parts)


def _home(owners: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each word or pair."""
    return (scrambled(owners.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _packets(homes: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The values for each bucket, in their order."""
    order = np.argsort(homes, kind="stable")
    found, starts = np.unique(homes[order], return_index=True)
    for number, at in zip(found, np.split(order, starts[1:]), strict=False):
        yield int(number), [_pack(column[at]) for column in columns]


_PAIRS = "bucket long, before binary, after binary, counts binary"
_VALUES = "bucket long, kind int, keys binary, counts binary, values binary"


def _rows(names: str, packets: Iterator[tuple[int, list[bytes]]]) -> pa.RecordBatch:
    names = [column.split()[0] for column in names.split(", ")]
    schema = pa.schema([(name, {"bucket": pa.int64(), "kind": pa.int32()}.get(name, pa.binary())) for name in names])
    return pa.RecordBatch.from_pylist([dict(zip(names, [bucket, *values], strict=True)) for bucket, values in packets], schema=schema)


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A number of 48 bits for each pair of words.

    Among the pairs of a bucket, less than one in a hundred million is taken for another.
    """
    return ((scrambled(before.view(np.uint64)) ^ after.view(np.uint64)) & np.uint64(2**48 - 1)).view(np.int64)


def pair_homes(before: np.ndarray, after: np.ndarray, keys: np.ndarray, buckets: int) -> np.ndarray:
    """A pair is in the bucket of its first rare word."""
    return _home(np.where(before < 0, before, np.where(after < 0, after, keys)), buckets)


def _merge_bucket(packets: pa.Table) -> pa.Table:
    """One packet with the summed counts of a bucket."""
    before, after, counts = (_unpack(packets[name]) for name in ("before", "after", "counts"))
    _, counts, before, after = _merged(pair_keys(before, after), counts, before, after)
    return pa.Table.from_batches([_rows(_PAIRS, iter([(packets["bucket"][0].as_py(), [_pack(before), _pack(after), _pack(counts)])]))])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        word, count = np.unique(tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count.astype(np.int64))], names=["word", "n"])


@dataclass
class Vocabulary:
    """The words that every task knows, sorted by hash, and their counts."""

    words: np.ndarray
    counts: np.ndarray

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each known word; a negative number made from the hash for all others."""
        at = _find(hashes, self.words)
        return np.where(at < len(self.words), at, hashes.view(np.int64) | np.iinfo(np.int64).min)

    def before(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The word before each one; a text begins after an end."""
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[bounds[:-1]] = self.ids(np.array([END]))[0]
        return before


def seat(queue: np.ndarray, prior: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of every dish after its ``queue`` of customers takes new seats.

    A customer opens a table in proportion to ``(strength + discount * tables) *
    prior`` and joins one in proportion to the customers there; ``others`` are the
    restaurant's tables with other dishes.  Long queues are seated in groups that
    grow with the number already seated.
    """
    opened, seated = np.ones(len(queue)), np.ones(len(queue), np.int64)
    waiting = np.flatnonzero(seated < queue)
    while len(waiting):
        group = np.minimum(np.maximum(seated[waiting] // 8, 1), queue[waiting] - seated[waiting])
        new = (STRENGTH + DISCOUNT * (others[waiting] + opened[waiting])) * prior[waiting]
        opened[waiting] += rng.binomial(group, new / (new + seated[waiting] - DISCOUNT * opened[waiting]))
        seated[waiting] += group
        waiting = waiting[seated[waiting] < queue[waiting]]
    return opened


@dataclass
class Restaurants:
    """Tables in the restaurants of known words, and with each of them as the dish.

    The last values stand for words that are not known.  The parent has ``customers``,
    one for each table below it, and a table for each of ``kinds`` words.
    """

    tables: np.ndarray
    served: np.ndarray
    customers: float
    kinds: int
    discount: float

    def chances(self, served: np.ndarray) -> np.ndarray:
        """The parent's chance of words by the number of tables that serve them."""
        return (served - self.discount) / (self.customers + STRENGTH)

    def unseen(self) -> float:
        """The parent's chance of all words that were never seen."""
        return (STRENGTH + self.discount * self.kinds) / (self.customers + STRENGTH)


class Bucket:
    """The pairs of one bucket, and how their customers sit.

    A pair of rare words from two buckets is in both: it sits in the first word's
    restaurant, and is a guest in the bucket of its second word.
    """

    def __init__(self, row: pa.Table, buckets: int) -> None:
        self.number = row["bucket"][0].as_py()
        self.before, self.after, self.counts = (_unpack(row[name]) for name in ("before", "after", "counts"))
        self.both = (self.before < 0) & (self.after < 0)
        self.guest = self.both & (_home(self.before, buckets) != self.number)
        self.away = self.both & (_home(self.after, buckets) != self.number)
        # Places of the pairs that begin, or end, with a rare word of this bucket, and the number of that word.
        self.begin, self.end = np.flatnonzero((self.before < 0) & ~self.guest), np.flatnonzero((self.after < 0) & ~self.away)
        self.words, self.first = np.unique(self.before[self.begin], return_inverse=True)
        self.second = np.searchsorted(self.words, self.after[self.end])

    def tables_of_words(self, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each rare word, tables in its restaurant and tables with it as the dish."""
        return np.bincount(self.first, tables[self.begin], len(self.words)), np.bincount(self.second, tables[self.end], len(self.words))

    def surroundings(self, shared: Restaurants, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, the tables of its restaurant and the parent's chance of its dish."""
        around, served = shared.tables[np.maximum(self.before, -1)], shared.served[np.maximum(self.after, -1)]
        inside, rare = self.tables_of_words(tables)
        around[self.begin], served[self.end] = inside[self.first], rare[self.second]
        return around, shared.chances(served)

    def average_tables(self, shared: Restaurants | None) -> np.ndarray:
        """Tables of each pair's dish in its restaurant, averaged over samples.

        A lone customer always has one table.  So has a pair of two rare words, for which
        a second one is next to impossible.  The same bucket gives the same samples.
        """
        tables, rng = np.ones(len(self.counts)), np.random.default_rng([SEED, self.number])
        if shared is None:
            return tables
        several = np.flatnonzero((self.counts > 1) & ~self.both)
        queue, total = self.counts[several], np.zeros(len(several))
        for sweep in range(BURN_IN + SAMPLES):
            around, chance = self.surroundings(shared, tables)
            tables[several] = seat(queue, chance[several], np.maximum(around[several] - tables[several], 0), rng)
            if sweep >= BURN_IN:
                total += tables[several] / SAMPLES
        tables[several] = total
        return tables


def _buckets(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[Bucket]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield Bucket(pa.Table.from_batches([batch.slice(at, 1)]), buckets)


def _table_sums(pairs: DataFrame, buckets: int, often_from: int, shared: object | None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Tables by known restaurant and dish, discounted customers of frequent pairs, and all tables.

    Each is bounded by ``KNOWN``.  Without ``shared`` every pair has one table.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches, buckets):
            tables = bucket.average_tables(shared.value if shared else None)
            often = bucket.counts >= often_from
            found = {kind: _merged(ids[ids >= 0], tables[ids >= 0]) for kind, ids in ((CONTEXT, bucket.before), (DISH, bucket.after))}
            found[PAIR] = [pair_keys(bucket.before[often], bucket.after[often]), (bucket.counts - DISCOUNT * tables)[often]]
            found[ALL] = [np.zeros(1, np.int64), tables[~bucket.guest].sum(keepdims=True)]
            for kind, (ids, values) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), kind, np.int32)), pa.array(ids), pa.array(values)], names=["kind", "id", "value"])

    sums = pairs.mapInArrow(summed, "kind int, id long, value double").groupBy("kind", "id").agg(F.sum("value").alias("value")).toPandas().sort_values("id")
    return {kind: (part["id"].to_numpy(np.int64), part["value"].to_numpy(float)) for kind in (CONTEXT, DISH, PAIR, ALL) for part in [sums[sums["kind"] == kind]]}


def _dense(found: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    values = np.zeros(size)
    values[found[0]] = found[1]
    return values


def word_scores(counts: np.ndarray, tables: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log-chance of each word as a new dish, plus that of a new dish in its own restaurant."""
    return np.log10((STRENGTH + DISCOUNT * tables) / (counts + STRENGTH) * chances)


@dataclass
class Model:
    """All bounded parts of the trained model, sent to every task."""

    vocabulary: Vocabulary
    scores: np.ndarray
    final: Restaurants
    frequent: np.ndarray
    frequent_customers: np.ndarray


def train(training: DataFrame) -> tuple[Model, DataFrame, int, int, int]:
    """The model of ``text``, packed values of pairs and rare words, and the numbers of tokens, words and buckets."""
    context = training.sparkSession.sparkContext
    counts = cut_lineage(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    alike = dict(zip(sizes["n"].tolist(), sizes["words"].tolist(), strict=True))
    total, distinct, once, twice = sum(n * words for n, words in alike.items()), sum(alike.values()), alike.get(1, 0), alike.get(2, 0)
    known_from = min((n for n, words in zip(alike, accumulate(alike.values()), strict=True) if words <= KNOWN), default=total + 1)
    often_from, buckets = max(-(-total // KNOWN), known_from), total // BUCKET + 1
    known = counts.filter(F.col("n") >= known_from).toPandas()
    words, sizes = known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], sizes[order])
    sent, size = context.broadcast(vocabulary), len(words)

    def pair_packets(keys: np.ndarray, times: np.ndarray, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        homes, second = pair_homes(before, after, keys, buckets), _home(after, buckets)
        guests = np.flatnonzero((before < 0) & (after < 0) & (homes != second))
        columns = [np.concatenate([column, column[guests]]) for column in (before, after, times)]
        return _rows(_PAIRS, _packets(np.concatenate([homes, second[guests]]), *columns))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = [np.zeros(0, np.int64)] * 4
        found = none
        for batch in small_batches(batches):
            hashes, bounds = tokens(batch.column("text"))
            after = sent.value.ids(hashes)
            before = sent.value.before(after, bounds)
            more = [pair_keys(before, after), np.ones(len(after), np.int64), before, after]
            found = _merged(*map(np.concatenate, zip(found, more, strict=True)))
            if len(found[0]) > BUCKET // 4:
                yield pair_packets(*found)
                found = none
        yield pair_packets(*found)

    pairs = cut_lineage(training.mapInArrow(count_pairs, _PAIRS).groupBy("bucket").applyInArrow(_merge_bucket, _PAIRS))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    sums, shared, final = _table_sums(pairs, buckets, often_from, None), None, None
    for turn in range(ROUNDS + 1):
        if turn:
            shared = context.broadcast(final)
            sums = _table_sums(pairs, buckets, often_from, shared)
        final = Restaurants(_dense(sums[CONTEXT], size + 1), _dense(sums[DISH], size + 1), float(sums[ALL][1].sum()), distinct, discount)
    scores = word_scores(vocabulary.counts, final.tables[:-1], final.chances(final.served[:-1]))
    model = Model(vocabulary, scores, final, *sums[PAIR])
    trained = context.broadcast(final)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each pair's gain over a new dish, and the counts and scores of rare words.

        Pairs whose second word is in another bucket get its chance from there.
        """
        for bucket in _buckets(batches, buckets):
            tables = bucket.average_tables(shared.value)
            around, chance = bucket.surroundings(trained.value, tables)
            keys, own, guest = pair_keys(bucket.before, bucket.after), ~bucket.guest, bucket.guest
            gains = (bucket.counts - DISCOUNT * tables) / (STRENGTH + DISCOUNT * around) / np.where(bucket.away, 1.0, chance)
            gains = gains.astype(np.float32).astype(float)  # half of the bytes are 0 and take no room
            inside, served = bucket.tables_of_words(tables)
            times = np.bincount(bucket.first, bucket.counts[bucket.begin], len(bucket.words)).astype(np.int64)
            scores = word_scores(times, inside, trained.value.chances(served))
            yield _rows(_VALUES, iter([
                (bucket.number, [PAIRS, _pack(keys[own]), b"", _pack(gains[own])]),
                (bucket.number, [WORDS, _pack(bucket.words), _pack(times), _pack(scores)]),
                *[(home, [GUESTS, k, b"", v]) for home, (k, v) in _packets(_home(bucket.before[guest], buckets), keys[guest], chance[guest])],
            ]))

    return model, pairs.mapInArrow(finish, _VALUES), total, distinct, buckets


_PARTS = pa.schema([
    ("bucket", pa.int64()), ("batch", pa.int64()), ("kind", pa.int32()), ("keys", pa.binary()), ("rows", pa.binary()),
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
])
_TEXTS = "batch long, row long, doc_id long, n_tokens long, n_known long, base double, score double"
_SUMS = "rows binary, known binary, bases binary, scores binary"


def _by_row(rows: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct neighbours in ``rows``, and the sums of the values of each."""
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return [rows[starts], *[np.add.reduceat(v.astype(float), starts) for v in values]]


def _add_sums(parts: pa.Table) -> pa.Table:
    """Whole scores of one batch of texts, from their own rows and the sums of all buckets."""
    texts = parts.filter(pc.is_valid(parts["row"])).sort_by("row")
    at = np.searchsorted(texts["row"].to_numpy(), _unpack(parts["rows"].drop_null()))
    known, base, score = (np.bincount(at, _unpack(parts[name].drop_null()).view(float), texts.num_rows) for name in ("known", "bases", "scores"))
    n_known = texts["n_known"].to_numpy() + known.astype(np.int64)
    return pa.table([texts["doc_id"], texts["n_tokens"], n_known, texts["base"].to_numpy() + base, texts["score"].to_numpy() + score], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Log-probabilities of every text under a model of the rows where ``learns`` holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns for each
    row ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (smoothed word frequencies) and ``score``, both in powers of ten.  Null and empty
    texts have the end as their only token.  Equal texts have equal scores.
    """
    model, trained, total, distinct, buckets = train(docs.filter(learns).select("text"))
    shared, floor = docs.sparkSession.sparkContext.broadcast(model), float(np.log10(total + 0.5 * (distinct + 1)))

    def score_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score what every task knows, and send the rest to its bucket."""
        found, names = shared.value, _PARTS.names
        vocabulary = found.vocabulary
        for batch in small_batches(batches):
            hashes, bounds = tokens(batch.column("text"))
            ids, rows = vocabulary.ids(hashes), batch.column("row").to_numpy()
            before, known = vocabulary.before(ids, bounds), ids >= 0
            pairs = pair_keys(before, ids)
            place = _find(pairs, found.frequent)
            often = place < len(found.frequent)
            score, base = np.zeros(len(pairs)), np.full(len(pairs), -floor)
            spread = (STRENGTH + DISCOUNT * found.final.tables[before[often]]) * found.final.chances(found.final.served[ids[often]])
            score[often] = np.log10(1 + found.frequent_customers[place[often]] / spread)
            score[known] += found.scores[ids[known]]
            base[known] += np.log10(vocabulary.counts[ids[known]] + 0.5)
            size = batch.num_rows
            sums = [pa.array(np.add.reduceat(values, bounds[:-1])) for values in (known.astype(np.int64), base, score)]
            first = int(rows[0]) if size else 0
            plain = [pa.array(rows % buckets), pa.array(np.full(size, first)), pa.array(np.full(size, TEXTS, np.int32)), pa.nulls(size, pa.binary()), pa.nulls(size, pa.binary())]
            yield pa.RecordBatch.from_arrays([*plain, batch.column("row"), batch.column("doc_id"), pa.array(np.diff(bounds)), *sums], names=names)
            owner = np.repeat(rows, np.diff(bounds))
            rest = [(PAIRS, pair_homes(before, ids, pairs, buckets)[~often], pairs[~often], owner[~often]), (WORDS, _home(ids[~known], buckets), ids[~known], owner[~known])]
            packets = [{"bucket": b, "batch": first, "kind": kind, "keys": k, "rows": r} for kind, homes, keys, own in rest for b, (k, r) in _packets(homes, keys, own)]
            yield pa.RecordBatch.from_pylist(packets, schema=_PARTS)

    def score_bucket(learned: pa.Table, parts: pa.Table) -> pa.Table:
        """Sums for each text over the pairs and words of one bucket, packed by batch of texts."""
        unseen, sums = np.log10(shared.value.final.unseen()), []
        (pairs, _, gains), (words, times, scores), (guests, _, chances) = (
            [_unpack(mine[name]) for name in ("keys", "counts", "values")] for kind in (PAIRS, WORDS, GUESTS) for mine in [learned.filter(pc.equal(learned["kind"], kind))]
        )
        gains = gains.view(float).copy()
        gains[_find(guests, pairs)] /= chances.view(float)
        gains, times, scores = np.append(np.log10(1 + gains), 0), np.append(times, 0), np.append(scores.view(float), unseen)
        for kind, keys in ((PAIRS, pairs), (WORDS, words)):
            theirs = parts.filter(pc.equal(parts["kind"], kind))
            for packet in range(theirs.num_rows):
                wanted, rows = (_unpack(theirs[name].slice(packet, 1)) for name in ("keys", "rows"))
                at, none = _find(wanted, keys), np.zeros(len(wanted))
                columns = (none, none, gains[at]) if kind == PAIRS else (times[at] > 0, np.log10(times[at] + 0.5), scores[at])
                packed = map(_pack, _by_row(rows, *columns))
                sums.append({"batch": theirs["batch"][packet].as_py()} | dict(zip(("rows", "known", "bases", "scores"), packed, strict=True)))
        texts = parts.filter(pc.equal(parts["kind"], TEXTS)).select(["batch", "row", "doc_id", "n_tokens", "n_known", "base", "score"])
        schema = pa.schema([*texts.schema, *[(name, pa.binary()) for name in ("rows", "known", "bases", "scores")]])
        return pa.concat_tables([texts, pa.Table.from_pylist(sums, schema=schema)], promote_options="default").select(schema.names)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = numbered.mapInArrow(score_known, "bucket long, batch long, kind int, keys binary, rows binary, row long, doc_id long, n_tokens long, n_known long, base double, score double")
    scored = trained.groupBy("bucket").cogroup(parts.groupBy("bucket")).applyInArrow(score_bucket, f"{_TEXTS}, {_SUMS}")
    sums = scored.groupBy("batch").applyInArrow(_add_sums, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: Column) -> Column:
    """One in five documents, by their id; rows without an id are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model and word-frequency scores of every row of ``documents``."""
    prepare(spark)
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
