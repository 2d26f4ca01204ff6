"""Documents in slices that exchange packed numbers.

Finding what repeats across a corpus needs a number for every word or so.  One
DataFrame row per number is costly, so documents are put into slices of a few
megabytes, a task turns a slice into a few arrays of numbers, and only those arrays
travel: one row per slice and bucket, sent to the task that holds the bucket and
answered from there.  Every slice sends a number once at most, so a passage in a
third of all documents puts no more into a bucket than there are slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
#: Slices whose numbers meet in one bucket hold about this many slices' worth of them.
SLICES_PER_BUCKET = 8

PACKED = "bucket int, slice int, data binary"


def in_slices(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """Rows as ``(slice, id, tie, text, row)`` and the number of slices.

    ``row`` holds all columns as they came.  A row's slice follows from its id and text
    alone, so each evaluation deals the rows alike.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    count = int(size // slice_bytes) + 1
    tie = F.xxhash64("text", "doc_id")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(
        F.pmod(tie, F.lit(count)).cast("int").alias("slice"),
        F.col("doc_id").cast("long").alias("id"),
        tie.alias("tie"),
        F.col("text").cast("string").alias("text"),
        F.struct(*rest).alias("row"),
    ), count


def with_row(rows: DataFrame, more: str) -> T.StructType:
    """The schema of a result that holds ``row`` as it came, and the fields ``more``."""
    return T.StructType([rows.schema["row"], *T.StructType.fromDDL(more).fields])


def ordered(rows: pa.Table) -> pa.Table:
    """A slice's rows in ascending id (null first), the same on each evaluation."""
    return rows.take(pc.sort_indices(rows, [("id", "ascending"), ("tie", "ascending")], null_placement="at_start"))


def column(table: pa.Table, name: str) -> pa.Array:
    """One column as a single array."""
    chunks = table.column(name).combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks)


def pack(values: np.ndarray, by: np.ndarray, buckets: int, number: int) -> pa.Table:
    """One row for each bucket, with the values whose ``by`` falls there."""
    bucket = (by % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    values, bucket = values[order], bucket[order]
    found, begin = np.unique(bucket, return_index=True)
    parts = [x.tobytes() for x in np.split(values, begin[1:])] if len(found) else []
    return pa.table({
        "bucket": pa.array(found, pa.int32()),
        "slice": pa.array(np.full(len(found), number), pa.int32()),
        "data": pa.array(parts, pa.binary()),
    })


def unpack(table: pa.Table, kind: np.dtype | type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All values of packed rows, and the slice that each came from."""
    parts = [np.frombuffer(x, kind) for x in column(table, "data").to_pylist()]
    numbers = np.repeat(column(table, "slice").to_numpy(), [len(x) for x in parts]) if parts else np.zeros(0, np.int32)
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), numbers


def answers(values: np.ndarray, numbers: np.ndarray) -> pa.Table:
    """One row for each slice, with the values that go back to it."""
    order = np.argsort(numbers, kind="stable")
    values, numbers = values[order], numbers[order]
    found, begin = np.unique(numbers, return_index=True)
    parts = [x.tobytes() for x in np.split(values, begin[1:])] if len(found) else []
    return pa.table({"slice": pa.array(found, pa.int32()), "data": pa.array(parts, pa.binary())})


def _shared(table: pa.Table) -> pa.Table:
    values, numbers = unpack(table)
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    both = np.zeros(len(values), bool)
    both[order[1:]] = same
    both[order[:-1]] |= same
    return answers(values[both], numbers[both])


def shared(asked: DataFrame) -> DataFrame:
    """The numbers that two or more slices sent, told to each slice that sent them."""
    return asked.groupBy("bucket").applyInArrow(_shared, "slice int, data binary")


def ask(rows: DataFrame, work: Callable[[pa.Table], Iterator[pa.Table] | pa.Table], schema: str | T.StructType) -> DataFrame:
    """``work`` on each slice."""
    return rows.groupBy("slice").applyInArrow(work, schema)


def ask_with(rows: DataFrame, told: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str | T.StructType) -> DataFrame:
    """``work`` on each slice and on what was told to it."""
    def one(own: pa.Table, got: pa.Table) -> pa.Table:
        return work(own, got)

    return rows.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(one, schema)


def buckets_for(count: int) -> int:
    """Buckets for ``count`` slices."""
    return count // SLICES_PER_BUCKET + 1
