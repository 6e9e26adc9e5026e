"""Small helpers shared by the operators: written intermediate tables and batched text maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handed to a function at a time: bounds the memory of one Python worker.
TEXTS_PER_CALL = 256


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back, which cuts its lineage on shared storage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, key: str, text: str,
              apply: Callable[[list[Any], list[str]], Sequence[Any]], schema: str) -> DataFrame:
    """Run `apply(keys, texts)` over batches of rows and return its columns under `schema`.

    Null texts arrive as empty ones. `apply` may return more or fewer rows than it was given.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                texts = [t or "" for t in part.column(1).to_pylist()]
                out = apply(part.column(0).to_pylist(), texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(out, arrow, strict=True)],
                    schema=arrow)

    return df.select(F.col(key), F.col(text)).mapInArrow(run, schema)


def crc_remainder(key: str, parts: int):
    """`crc32` of a key written as text, modulo `parts`: a stable split of rows."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))
