"""Apply a Python function to every text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def map_text(df: DataFrame, keep: Sequence[str], text: str | Sequence[str], function: Callable[..., tuple], fields: str) -> DataFrame:
    """``keep`` columns of ``df`` followed by ``fields`` (DDL), filled with ``function(text)``.

    ``text`` may name several string columns, one for each argument.  Null
    counts as empty.  Texts are taken from the batch one row at a time, so only
    one row is held as Python strings.
    """
    texts = [text] if isinstance(text, str) else list(text)
    added = StructType.fromDDL(fields)
    kept = df.select(*keep).schema
    types = [(f.name, to_arrow_type(f.dataType)) for f in added]

    def run(batches):
        for batch in batches:
            cells = zip(*(batch.column(len(kept) + i) for i in range(len(texts))))
            values = [function(*(cell.as_py() or "" for cell in row)) for row in cells]
            columns = zip(*values) if values else [[] for _ in types]
            arrays = [batch.column(i) for i in range(len(kept))]
            arrays += [pa.array(list(column), kind) for column, (_, kind) in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, [*kept.names, *(name for name, _ in types)])

    source = df.select(*keep, *(F.col(name).alias(f"argument_{i}") for i, name in enumerate(texts)))
    return source.mapInArrow(run, StructType([*kept.fields, *added.fields]))


ROWS_AT_ONCE = 256


def text_function(function: Callable, returns: str):
    """``function`` of one or more texts as a function of columns, giving the DDL type ``returns``.

    Only the texts go to Python; the other columns of a row stay where they
    are.  Null counts as empty.  Few results at a time are held as Python
    objects.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(*texts):
        pieces = [pa.array([], kind)]
        for start in range(0, len(texts[0]), ROWS_AT_ONCE):
            rows = zip(*(t.slice(start, ROWS_AT_ONCE) for t in texts))
            pieces.append(pa.array([function(*(cell.as_py() or "" for cell in row)) for row in rows], kind))
        return pa.concat_arrays(pieces)

    # such functions are costly: as one that may not be repeated, it runs once a row
    return F.arrow_udf(run, returns).asNondeterministic()
