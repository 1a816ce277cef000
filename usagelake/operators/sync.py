"""Comparing two copies of the event table and bringing one in line with the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.functions import json as J
from usagelake.session import scratch_path


def _same_json(text: Column) -> Column:
    """One spelling for equal JSON: sorted keys, no white space; text that is not JSON stays as it is.

    The first pass may write a number as ``1000.0`` that the second shortens to ``1000``.
    """
    once = F.coalesce(F.to_json(J.strict_parse(text)), text)
    return F.coalesce(F.to_json(J.strict_parse(once)), once)


def store_changes(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """What must change in ``backup`` to equal ``primary``: ``id``, ``change`` and ``changed_columns``.

    ``change`` is ``insert``, ``delete`` or ``update``; only updates name their
    columns. Payloads are compared as JSON. The first join carries a hash in place
    of each payload; only payloads whose text differs are then fetched and parsed.
    """
    spark = primary.sparkSession
    plain = [c for c in S.EVENT_COLUMNS if c not in ("id", "event_data")]

    def side(ev: DataFrame, name: str) -> DataFrame:
        return ev.select("id", F.struct(*plain, F.sha2("event_data", 256).alias("event_data")).alias(name))

    new, old = F.col("new"), F.col("old")
    unlike = F.filter(F.array(*[F.when(~new[c].eqNullSafe(old[c]), F.lit(c)) for c in S.EVENT_COLUMNS if c != "id"]), lambda c: c.isNotNull())
    kind = F.when(old.isNull(), F.lit("insert")).when(new.isNull(), F.lit("delete")).otherwise(F.lit("update"))
    met = side(primary, "new").join(side(backup, "old"), "id", "full").select("id", kind.alias("change"), F.when(kind == "update", unlike).alias("changed_columns"))
    path = scratch_path(spark, "store_changes")
    met.filter(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0)).write.parquet(path)
    found = spark.read.parquet(path)

    texts = found.filter(F.array_contains("changed_columns", "event_data")).select("id")
    pairs = [ev.join(texts, "id", "left_semi").select("id", _same_json(F.col("event_data")).alias(name)) for ev, name in ((primary, "_new"), (backup, "_old"))]
    alike = pairs[0].join(pairs[1], "id").filter(F.col("_new").eqNullSafe(F.col("_old"))).select("id", F.lit(True).alias("_alike"))
    columns = F.when(F.col("_alike"), F.array_remove("changed_columns", "event_data")).otherwise(F.col("changed_columns"))
    checked = found.join(alike, "id", "left").select("id", "change", columns.alias("changed_columns"))
    return checked.filter(F.col("changed_columns").isNull() | (F.size("changed_columns") > 0))


def apply_changes(primary: DataFrame, backup: DataFrame, changes: DataFrame) -> DataFrame:
    """``backup`` with the rows in ``changes`` taken from ``primary``."""
    kept = backup.join(changes.select("id"), "id", "left_anti").select(*S.EVENT_COLUMNS)
    return kept.unionByName(primary.join(changes.filter(F.col("change") != "delete").select("id"), "id", "left_semi").select(*S.EVENT_COLUMNS))
