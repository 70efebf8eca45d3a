"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and the control characters from tab to carriage return separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Words of ``text`` in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``, counted without a list of them; null has none."""
    # Each word shrinks to one letter; the added one keeps blank texts from staying as they are.
    letters = F.regexp_replace(F.concat(F.coalesce(text, F.lit("")), F.lit(" x")), r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")
    return (F.length(letters) - 1).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    # The built-in function is faster, but equal for texts of ASCII only.
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as one struct ``row``.

    Operators add their own columns beside ``row``, so no input column can clash
    with them, and return the input with ``unpacked``.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(rows: DataFrame, *added: str) -> DataFrame:
    """The input columns followed by ``added``, which replace namesakes."""
    names = {name.lower() for name in added}
    own = [f for f in rows.schema["row"].dataType.names if f.lower() not in names]
    return rows.select(*[F.col("row")[f].alias(f) for f in own], *added)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A lambda that refers to an outer expression would compute it again for
    every element; a bound variable is computed before the lambda runs.
    """
    return F.transform(F.array(value), use)[0]


def over_runs(items: Column, length: int, use: Callable[..., Column]) -> Column:
    """``use`` of every run of ``length`` neighbours in ``items``; shorter arrays have none."""

    def runs(bound: Column) -> Column:
        starts = F.slice(bound, F.lit(1), F.greatest(F.size(bound) - (length - 1), F.lit(0)))
        return F.transform(starts, lambda item, i: use(item, *[F.get(bound, i + step) for step in range(1, length)]))

    return bind(items, runs)


def gram_hashes(hashes: Column, length: int) -> Column:
    """64-bit hash of every run of ``length`` neighbours in ``hashes``."""
    return over_runs(hashes, length, F.xxhash64)
