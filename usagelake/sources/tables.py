"""Reading the event store and its feeds, and writing table snapshots.

Parquet tables cannot be updated in place, and a job must not overwrite the
table it reads. Every change is therefore written as a *snapshot*: a new
folder holding the whole new table, which the caller then adopts as the
current version. Snapshots land below the shared scratch root unless the
caller names a destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from usagelake import schema as S
from usagelake.session import configure, scratch_path


def table_path(root: str, name: str) -> str:
    """Path of one table in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, read with its fixed schema."""
    configure(spark)
    return spark.read.schema(S.TABLES[name]).parquet(table_path(root, name))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The event store (``usage_events``)."""
    return read_table(spark, root, "usage_events")


def read_recorder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The legacy log's events, payload rows and type names."""
    return (
        read_table(spark, root, "recorder_events"),
        read_table(spark, root, "recorder_data"),
        read_table(spark, root, "recorder_types"),
    )


def existing_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet; other errors are raised."""
    try:
        return spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_snapshot(df: DataFrame, path: str | None = None, name: str = "snapshot", schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as a new table version and return it read back from storage.

    Reading back cuts the lineage, so later stages and retries after a lost
    executor start from the written files.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)


def read_events_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the event table from a relational database in parallel id slices.

    Spark splits ``[lower_id, upper_id]`` into ``slices`` stride ranges; the
    first and last slices are open-ended, so rows outside the bounds are still
    read exactly once. The declared schema is applied on the result.
    """
    configure(spark)
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=slices,
        properties=dict(properties or {}),
    )
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in S.EVENTS.fields])


def write_events_jdbc(
    ev: DataFrame,
    url: str,
    table: str,
    batch_size: int = 100,
    properties: dict[str, str] | None = None,
) -> None:
    """Append the event table to a relational table in batches of ``batch_size`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    ev.select(*S.EVENT_COLUMNS).write.jdbc(url, table, mode="append", properties=props)
