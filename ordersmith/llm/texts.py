"""Run numpy or plain Python code over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Characters of text that are worked on at once; a longer text makes a batch of its own.
BATCH_CHARS = 1_000_000


def text_slices(batch: pa.RecordBatch, column: int, chars: int = BATCH_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Pieces of ``batch`` with about ``chars`` characters of text each, null texts as ''."""
    texts = ["" if text is None else text for text in batch.column(column).to_pylist()]
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or end == len(texts):
            yield batch.slice(start, end - start), texts[start:end]
            start, size = end, 0


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while a column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(docs: DataFrame, fields: list[StructField], compute: Callable[[list[str]], list[pa.Array]],
                      column: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with new columns ``compute`` derives from a list of texts.

    Columns of ``docs`` with the name of a new one are replaced.  With
    ``drop_text`` the text itself isn't returned.
    """
    new = {field.name.lower() for field in fields}
    names = [c for c in docs.columns if c.lower() not in new and not (drop_text and c == column)]
    given = docs.select(F.col(f"`{column}`").alias(free_name(docs, "_text")), *[F.col(f"`{c}`") for c in names])
    schema = StructType([*given.schema.fields[1:], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch, 0):
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], *compute(texts)], names=schema.names)

    return given.mapInArrow(run, schema)
