"""Records in XML texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

_WHOLE = re.compile(r"-?[0-9]+")


def xml_records(df: DataFrame, text: str, record: str, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per ``record`` element directly below the root of each text.

    ``fields`` maps a new column to the child element that it comes from and its type,
    ``bigint`` or ``string``; of several children with one name the first counts.
    Missing and empty children give NULL, and so does anything but a whole number of 64
    bits in a ``bigint``.  ``position`` numbers a text's records from 1.  NULL texts give
    no rows.  A text that is not well-formed gives one row without a ``position``.
    The columns of ``df`` but ``text`` are kept.
    """
    kept = [name for name in df.columns if name != text]

    def value(element: ElementTree.Element, child: str, kind: str) -> int | str | None:
        found = element.find(child)
        if found is None or not found.text:
            return None
        if kind == "string":
            return found.text
        number = found.text.strip()
        # Numbers of more than 20 signs, leading zeros apart, are beyond 64 bits.
        if not _WHOLE.fullmatch(number) or len(number.lstrip("-").lstrip("0")) > 20:
            return None
        return whole if -(2**63) <= (whole := int(number)) < 2**63 else None

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[int] = []
            columns: dict[str, list] = {name: [] for name in ("position", *fields)}
            for i, document in enumerate(batch.column(text).to_pylist()):
                if document is None:
                    continue
                try:
                    found = [element for element in ElementTree.fromstring(document) if element.tag == record]
                except ElementTree.ParseError:
                    found = [None]
                for position, element in enumerate(found, 1):
                    rows.append(i)
                    columns["position"].append(None if element is None else position)
                    for name, (child, kind) in fields.items():
                        columns[name].append(None if element is None else value(element, child, kind))
            types = {name: pa.string() if kind == "string" else pa.int64() for name, (_, kind) in fields.items()} | {"position": pa.int64()}
            source = batch.select(kept).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*source.columns, *[pa.array(values, types[name]) for name, values in columns.items()]], names=[*kept, *columns])

    schema = [f"`{name}` {df.schema[name].dataType.simpleString()}" for name in kept] + ["position bigint"] + [f"`{name}` {kind}" for name, (_, kind) in fields.items()]
    return df.mapInArrow(unpacked, ", ".join(schema))
