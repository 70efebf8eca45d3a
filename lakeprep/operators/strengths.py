"""Strengths of opponents, learned from the margins of their meetings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def opponent_strengths(meetings: DataFrame, group: str, home: str, away: str, margin: str) -> DataFrame:
    """Strength of every opponent and the home advantage, for each ``group``.

    The numbers minimise the squared errors of ``home advantage + strength of home -
    strength of away`` against ``margin``, plus the squares of all strengths.  Meetings
    are summed for each pair before they are shuffled, so a task holds the pairs of one
    group, however often they met; the sparse equations are solved by conjugate
    gradients.  Returns ``group``, ``opponent`` and ``strength``; the row without an
    opponent has the home advantage.
    """
    pairs = meetings.groupBy(F.col(group).alias("group"), F.col(home).alias("home"), F.col(away).alias("away")).agg(
        F.count("*").alias("meetings"), F.sum(F.col(margin).cast("double")).alias("margin")
    )

    def solved(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("home", "ascending"), ("away", "ascending")])
        sides = [rows.column(name).to_numpy() for name in ("home", "away")]
        teams, at = np.unique(np.concatenate(sides), return_inverse=True)
        one, two = np.split(at, 2)
        times, margins = rows.column("meetings").to_numpy().astype(float), rows.column("margin").to_numpy()
        size = len(teams)

        def gathered(values: np.ndarray) -> np.ndarray:
            """Sums of pair values for each team, then for the home advantage."""
            return np.append(np.bincount(one, values, size) - np.bincount(two, values, size), values.sum())

        def applied(x: np.ndarray) -> np.ndarray:
            """The equations' left side."""
            return gathered(times * (x[-1] + x[one] - x[two])) + np.append(x[:-1], 0)

        diagonal = np.append(np.bincount(one, times * (one != two), size) + np.bincount(two, times * (one != two), size) + 1, times.sum())
        x, rest = np.zeros(size + 1), gathered(margins)
        enough = 1e-13 * np.linalg.norm(rest)
        step = scaled = rest / diagonal
        weight = rest @ scaled
        for _ in range(20 * (size + 1)):
            if np.linalg.norm(rest) <= enough:
                break
            moved = applied(step)
            length = weight / (step @ moved)
            x, rest = x + length * step, rest - length * moved
            scaled = rest / diagonal
            before, weight = weight, rest @ scaled
            step = scaled + weight / before * step
        group = pa.concat_arrays([rows.column("group").slice(0, 1).combine_chunks()] * (size + 1))
        return pa.table({"group": group, "opponent": pa.array([*teams.tolist(), None], pa.int64()), "strength": x})

    kind = pairs.schema["group"].dataType.simpleString()
    return pairs.groupBy("group").applyInArrow(solved, f"group {kind}, opponent long, strength double").withColumnRenamed("group", group)
