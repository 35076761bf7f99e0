"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from matchday.session import new_run_path

# A table's whole input row travels in this one struct column, so that working
# columns can never clash with the names of the input.
ROW = "row"


def column(name: str) -> Column:
    """A top-level column by its exact name, dots included."""
    return F.col(f"`{name}`")


def packed(df: DataFrame) -> DataFrame:
    """Every row as the single struct column ``row``."""
    return df.select(F.struct(*[column(c) for c in df.columns]).alias(ROW))


def field(name: str) -> Column:
    """A field of the packed row."""
    return F.col(ROW)[name]


def unpacked(df: DataFrame, names: list[str], added: dict[str, Column] | None = None) -> DataFrame:
    """The input columns ``names`` again, with ``added`` columns after them.

    An added column takes the place of an input column of the same name.
    """
    added = added or {}
    taken = {a.lower() for a in added}
    return df.select(*[field(c).alias(c) for c in names if c.lower() not in taken],
                     *[c.alias(a) for a, c in added.items()])


def text_key(text: Column) -> Column:
    """128 bits that identify a text: two hashes with unrelated seeds."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def stored(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read, and gives the
    planner measured sizes.
    """
    path = new_run_path(df.sparkSession, f"llm/{label}")
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]],
                schema: T.StructType | str) -> DataFrame:
    """Run ``function`` over the column lists of each Arrow batch of a partition."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, schema)
