"""Running a function over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CHARS = 1_000_000

TextFunction = Callable[[list[str]], dict[str, object]]


def slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most MAX_CHARS characters together, or one longer row."""
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > MAX_CHARS:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(df: DataFrame, keys: list[str], text_col: str, make: Callable[[], TextFunction],
              fields: str) -> DataFrame:
    """The ``keys`` columns with the columns that a function derives from each text.

    ``make()`` runs once per task and returns a function from a list of texts
    to one sequence per output field. ``fields`` is the schema of those fields
    as a DDL string. A null text is passed as an empty one. Columns of ``df``
    that are not named are dropped, so they never clash with the results.
    """
    chosen = df.select(*keys, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    extra = StructType.fromDDL(fields)
    schema = StructType([chosen.schema[k] for k in keys] + list(extra))
    names = extra.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(extra)
        function = make()
        for batch in batches:
            texts = batch.column(len(keys)).to_pylist()
            for start, stop in slices([len(t) for t in texts]):
                found = function(texts[start:stop])
                new = [pa.array(found[n], type=arrow.field(n).type) for n in names]
                old = [batch.column(i).slice(start, stop - start) for i in range(len(keys))]
                yield pa.RecordBatch.from_arrays(old + new, names=[*keys, *names])

    return chosen.mapInArrow(run, schema)
