"""Secrets in texts: fixed patterns, and formats learned from what these find.

Values that the patterns label as credentials form one prefix tree for each kind.
States whose continuations do not differ significantly are merged, which leaves a small
probabilistic automaton: it knows that a key starts with certain signs, or that any hex
digit may follow any other.  Long strings without a label teach an automaton of ordinary
strings.  A string counts as a secret if a credential format explains it far better.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.session import load, new_run_id, prepare, shared_dir

ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "learned"
KINDS = (ASSIGN, ACCESS, HEX, LEARNED)

# Letters of the names count in either case, but only ASCII ones.
_ASSIGN = re.compile(r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Strings long enough for a secret; a full stop at the end belongs to the sentence.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{15,}[A-Za-z0-9+/_=-]")
SHORTEST_VALUE = 6

# Automata learn from this many distinct values of each kind, chosen by hash, of up to this length.
EXAMPLES, LONGEST_EXAMPLE = 2_000, 200
# States differ if their shares do so by chance in fewer cases than this.
DOUBT = 0.05
# A string must be this many times as likely under a credential format, as a logarithm:
# in all, and for each sign.
MARGIN, MARGIN_PER_SIGN = math.log(1e9), 0.7
# One in this many labelled credentials may fit its own format less well than a secret must.
UNUSUAL = 50
_SIGNS = 66


class Automaton:
    """A probabilistic automaton that is learned by merging states of a prefix tree."""

    def __init__(self, examples: Iterable[str]) -> None:
        # For each state: the strings that pass it, those that end there, and for each sign the strings that go on and the next state.
        self.passing, self.ending, self.next = [0], [0], [{}]
        for text in examples:
            state = 0
            self.passing[0] += 1
            for sign in text:
                count, to = self.next[state].get(sign, (0, len(self.next)))
                if not count:
                    self.passing.append(0)
                    self.ending.append(0)
                    self.next.append({})
                self.next[state][sign] = count + 1, to
                self.passing[to] += 1
                state = to
            self.ending[state] += 1
        self._merge_states()

    def _alike(self, one: int, other: int) -> bool:
        """Whether nothing that follows either state differs significantly."""
        open_pairs = [(one, other)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.passing[a], self.passing[b]
            allowed = math.sqrt(math.log(2 / DOUBT) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if allowed >= 1:  # too few strings for any difference, here or further on
                continue
            if abs(self.ending[a] / n - self.ending[b] / m) > allowed:
                return False
            for sign in self.next[a].keys() | self.next[b].keys():
                (x, a_next), (y, b_next) = self.next[a].get(sign, (0, -1)), self.next[b].get(sign, (0, -1))
                if abs(x / n - y / m) > allowed:
                    return False
                if x and y:
                    open_pairs.append((a_next, b_next))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the strings of a state that still heads a tree to another state."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.passing[a] += self.passing[b]
            self.ending[a] += self.ending[b]
            for sign, (count, to) in self.next[b].items():
                known, state = self.next[a].get(sign, (0, to))
                self.next[a][sign] = known + count, state
                if known:
                    todo.append((state, to))

    def _merge_states(self) -> None:
        """Merge each state next to the settled ones into the first that is alike, or settle it."""
        settled = [0]
        while True:
            known = set(settled)
            edges = [(-count, state, sign, to) for state in settled for sign, (count, to) in self.next[state].items() if to not in known]
            if not edges:
                break
            _, state, sign, new = min(edges)
            same = next((old for old in settled if self._alike(old, new)), None)
            if same is None:
                settled.append(new)
            else:
                self.next[state][sign] = self.next[state][sign][0], same
                self._fold(same, new)
        number = {state: i for i, state in enumerate(settled)}
        self.passing, self.ending = [self.passing[s] for s in settled], [self.ending[s] for s in settled]
        self.next = [{sign: (count, number[to]) for sign, (count, to) in self.next[s].items()} for s in settled]

    def log_likelihood(self, text: str) -> float:
        """Logarithm of the chance that the automaton gives to ``text``.

        A sign that was never seen in a state takes half a string's share of it, spread
        over all signs, and the automaton stays where it is.
        """
        state, total = 0, 0.0
        for sign in text:
            count, to = self.next[state].get(sign, (0, state))
            total += math.log((count or 0.5 / _SIGNS) / (self.passing[state] + 0.5))
            state = to
        return total + math.log((self.ending[state] or 0.5 / _SIGNS) / (self.passing[state] + 0.5))


class Formats:
    """Automata of credentials and of ordinary strings."""

    def __init__(self, examples: dict[str, list[str]]) -> None:
        self.ordinary = Automaton(examples.get(LEARNED, []))
        # Each credential format with the likelihood for each sign that nearly all its examples reach.
        self.secret = []
        for kind in KINDS[:-1]:
            if texts := examples.get(kind):
                format_ = Automaton(texts)
                usual = sorted(format_.log_likelihood(text) / len(text) for text in texts)
                self.secret.append((format_, usual[len(usual) // UNUSUAL]))

    def score(self, text: str) -> float:
        """How much better the best fitting credential format explains ``text`` than ordinary strings do.

        The score is a logarithm of likelihoods, and minus infinity if ``text`` fits no format
        as well as labelled credentials do.
        """
        fitting = [value for format_, least in self.secret if (value := format_.log_likelihood(text)) >= least * len(text)]
        return max(fitting) - self.ordinary.log_likelihood(text) if fitting else -math.inf


def labelled(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of every string that a pattern finds, leftmost first for each kind."""
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= SHORTEST_VALUE:
            yield match.start(), match.end(), ASSIGN, match[1]
    for kind, pattern in ((ACCESS, _ACCESS), (HEX, _HEX)):
        for match in pattern.finditer(text):
            yield match.start(), match.end(), kind, match[0]


def candidates(text: str) -> list[tuple[int, int, str, str]]:
    """``labelled`` strings of ``text``, and long ones apart from them without a label."""
    found = sorted(labelled(text), key=lambda span: (span[0], KINDS.index(span[2])))
    taken, at = [], 0
    for start, end, *_ in found:
        if not taken or start >= taken[-1][1]:
            taken.append((start, end))
        else:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
    more = []
    for match in _STRING.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at == len(taken) or taken[at][0] >= match.end():
            more.append((match.start(), match.end(), LEARNED, match[0]))
    return sorted([*found, *more], key=lambda span: (span[0], KINDS.index(span[2])))


def _spans_type(last: str) -> str:
    return f"array<struct<start:long,end:long,kind:string,{last}>>"


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: all candidates of each text with their values."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind", "value"), span, strict=True)) for span in candidates(value.as_py() or "")] for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, kind)], names=["key", "spans"])

    return rows.mapInArrow(found, f"key {rows.schema['key'].dataType.simpleString()}, spans {_spans_type('value:string')}")


def learn_formats(found: DataFrame) -> Formats:
    """Learn automata from the candidates of a corpus: ``EXAMPLES`` distinct values of each kind at most."""
    values = found.select(F.explode("spans").alias("span")).select("span.kind", "span.value").filter(F.length("value") <= LONGEST_EXAMPLE).distinct()
    chosen = values.withColumn("at", F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))).filter(F.col("at") <= EXAMPLES)
    examples: dict[str, list[str]] = {}
    for kind, value in sorted(chosen.select("kind", "value").collect()):
        examples.setdefault(kind, []).append(value)
    return Formats(examples)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``, the secrets of each text by start and kind, with their scores.

    Spans count code points and exclude their end.  The kinds ``assign``, ``access`` and
    ``hex`` are fixed patterns and always reported; ``learned`` spans hold a string with
    the format of a credential but no label.  ``score`` compares the best credential
    format with ordinary strings.  Null and empty texts have no spans; every row has its
    own result, also repeated ones and those without a key.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "secret_formats", f"run={new_run_id()}")
    find_candidates(docs, key, text).write.parquet(folder)
    found = spark.read.parquet(folder)
    formats = spark.sparkContext.broadcast(learn_formats(found))

    @F.udf(_spans_type("score:double"), useArrow=False)
    def secrets(spans: list) -> list[tuple[int, int, str, float]]:
        scored = [(start, end, kind, formats.value.score(value), len(value)) for start, end, kind, value in spans]
        return [span[:4] for span in scored if span[2] != LEARNED or span[3] >= max(MARGIN, MARGIN_PER_SIGN * span[4])]

    # Most texts have no candidates and need no Python here.
    spans = F.when(F.size("spans") > 0, secrets("spans")).otherwise(F.array().cast(_spans_type("score:double")))
    return found.select(F.col("key").alias(key), spans.alias("spans"))


def _listed(spans: str) -> str:
    """SQL for ``kind:start:end`` of the spans, comma-joined."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of secrets in every row of ``documents``."""
    prepare(spark)
    found = find_secrets(load(spark, base_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:-1]]
    fixed = _listed(f"filter(spans, s -> s.kind != '{LEARNED}')")
    return found.select("doc_id", *counts, F.expr(f"sha2({fixed}, 256)").alias("base_sha256"), F.expr(_listed("spans")).alias("spans"))
