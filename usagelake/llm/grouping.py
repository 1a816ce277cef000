"""Working through grouped rows with bounded memory, and shared intermediate tables.

Candidate search gathers rows that share a key (an inverted list). A few keys
may hold a large part of all rows, so lists are dealt into parts of bounded
size in which every two rows of a list still meet, and no task ever holds more
than two blocks of a list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later stages start from these files, also after a lost executor, and Spark
    knows the table's real size when it chooses how to join it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matching_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text`` of the documents whose ``doc_id`` is in ``wanted``, with the columns of ``wanted``.

    Where Spark shuffles the texts for this join, a Bloom filter of the wanted
    ids first drops the other texts at the scan. Spark does so by itself for
    scans over 10 GB; the session is set to do it at any size. For Spark to
    consider it, ``wanted`` must be a stored table with a condition.
    """
    docs.sparkSession.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "1b")
    return docs.select(docs["doc_id"], docs["text"]).join(wanted, "doc_id")


def list_parts(length: Column, row_id: Column, block: int) -> Column:
    """The parts of its list that a row goes to, as an array of numbers.

    A list of up to ``block`` rows has the one part 0. A longer one is dealt
    into blocks by the hash of ``row_id``, and each pair of blocks makes a part.
    """
    blocks = F.ceil(length / F.lit(block)).cast("long")
    own = F.pmod(F.xxhash64(row_id), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``keys``, with the bounds of the groups in each table.

    Keys are integer columns without nulls. A table holds ``rows`` rows or one
    larger group; the last group of a batch waits for the next batch.
    """

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(waiting)
        edges = bounds(table)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), edges[:-1]
            waiting = table.slice(edges[-2]).to_batches()
        count = sum(b.num_rows for b in waiting)
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, bounds(table)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring the rows of each group together and apply ``function`` to tables of whole groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, keys):
            yield from function(table, edges)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
