"""Choose whole rows by their text, without moving the rows between machines."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(documents: DataFrame, decide: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``documents`` for whose ``text`` ``decide`` returns true, with all their columns."""
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column(text).to_pylist()), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
