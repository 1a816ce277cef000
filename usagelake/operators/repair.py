"""Bulk repairs of event history.

Each repair returns the whole table with only the matching rows changed;
unmatched rows keep every column byte for byte. Payload edits are shallow JSON
merges on the variant form of the payload, so untouched keys keep their JSON
types. Rule tables carry no join hints: Spark broadcasts them while they are
small. Every repair is idempotent: a second run finds nothing left to change.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake import schema as S
from usagelake.functions import json as J
from usagelake.functions.time import ntz, wall_clock_text
from usagelake.operators.ingest import MAX_TEXT, UNKNOWN
from usagelake.operators.ordinal import global_ordinal
from usagelake.operators.roster import app_key
from usagelake.operators.search import folded_words

CLICK_EVENT = "app_clicked"
EPOCH = dt.datetime(1970, 1, 1)


def json_value(text: Column) -> Column:
    """A variant holding ``text`` as a JSON string, or JSON null when it is NULL."""
    return F.coalesce(text.cast("variant"), F.parse_json(F.lit("null")))


def merged_payload(payload: Column, patch: dict[str, Column]) -> Column:
    """JSON text of ``payload`` (an object variant) with ``patch`` keys set at top level.

    Patch values are variants; a JSON null is written as ``null``, not removed.
    Other keys keep their values and JSON types.
    """
    keys = list(patch)
    as_map = payload.cast("map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin(keys))
    added = F.create_map(*[x for k in keys for x in (F.lit(k), patch[k])])
    return F.to_json(F.map_concat(kept, added))


def patch_payload(ev: DataFrame, where: Column, patch: dict[str, Column]) -> DataFrame:
    """Shallow-merge ``patch`` into the payload of rows where ``where`` holds.

    Matching rows whose payload is not a JSON object stay unchanged.
    """
    staged = ev.withColumn("_hit", F.coalesce(where, F.lit(False)))
    staged = staged.withColumn("_payload", F.when(F.col("_hit"), J.object_payload(F.col("event_data"))))
    payload = F.col("_payload")
    patched = F.when(F.col("_hit") & payload.isNotNull(), merged_payload(payload, patch)).otherwise(F.col("event_data"))
    return staged.select(*[patched.alias(c) if c == "event_data" else F.col(c) for c in ev.columns])


def _first_nonempty(*texts: Column) -> Column:
    return F.coalesce(*[F.when(t != "", t) for t in texts])


def _name_matches(ev: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the winning rename rule per row (lower priority wins) and the inputs of the new label."""
    best = F.min_by(F.struct("priority", "canonical", "label_from_payload"), "priority")
    small = rules.groupBy("alias").agg(best.alias("rule")).select("alias", "rule.*")
    by_col = small.select(
        F.col("alias").alias("_c_alias"),
        F.col("priority").alias("_c_pri"),
        F.col("canonical").alias("_c_can"),
        F.col("label_from_payload").alias("_c_flag"),
    )
    by_json = small.select(
        F.col("alias").alias("_j_alias"),
        F.col("priority").alias("_j_pri"),
        F.col("canonical").alias("_j_can"),
        F.col("label_from_payload").alias("_j_flag"),
    )
    payload = J.object_payload(F.col("event_data"))
    base = ev.withColumn("_payload", payload).withColumn("_json_app", J.text(F.col("_payload"), "$.app_name"))
    joined = base.join(by_col, base["app_name"] == by_col["_c_alias"], "left").join(
        by_json, base["_json_app"] == by_json["_j_alias"], "left"
    )
    use_col = F.col("_c_pri").isNotNull() & (F.col("_j_pri").isNull() | (F.col("_c_pri") <= F.col("_j_pri")))
    canonical = F.when(use_col, F.col("_c_can")).otherwise(F.col("_j_can"))
    flag = F.when(use_col, F.col("_c_flag")).otherwise(F.col("_j_flag"))
    p = F.col("_payload")
    label = _first_nonempty(
        J.text(p, "$.legacy_app_name_label"),
        J.text(p, "$.page_title"),
        F.when(F.col("app_name") != F.col("_canonical"), F.col("app_name")),
        F.when(F.coalesce(F.col("_flag"), F.lit(False)) & (F.col("_json_app") != F.col("_canonical")), F.col("_json_app")),
    )
    return (
        joined.withColumn("_canonical", canonical)
        .withColumn("_flag", flag)
        .withColumn("_label", label)
        .drop("_c_alias", "_c_pri", "_c_can", "_c_flag", "_j_alias", "_j_pri", "_j_can", "_j_flag")
    )


def canonicalize_app_names(ev: DataFrame, rules: DataFrame) -> DataFrame:
    """Rename alias spellings to their canonical name in column and payload.

    A row matches when its column or its payload ``app_name`` equals a rule's
    alias; when both match different rules the lower priority wins. The
    payload also gets ``legacy_app_name_label``: the existing label if
    non-empty, else ``page_title`` if non-empty, else the old column if not
    canonical, else (when the rule allows) the old payload name if not
    canonical, else JSON null. ``updated_at`` is left alone.
    """
    m = _name_matches(ev, rules)
    hit = F.col("_canonical").isNotNull()
    patch = {"app_name": F.col("_canonical").cast("variant"), "legacy_app_name_label": json_value(F.col("_label"))}
    new_payload = F.when(hit & F.col("_payload").isNotNull(), merged_payload(F.col("_payload"), patch))
    return m.select(
        *[
            F.when(hit, F.col("_canonical")).otherwise(F.col("app_name")).alias("app_name")
            if c == "app_name"
            else F.coalesce(new_payload, F.col("event_data")).alias("event_data")
            if c == "event_data"
            else F.col(c)
            for c in S.EVENT_COLUMNS
        ]
    )


def preview_name_repair(ev: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows the name repair would change, with old and new names and the new label."""
    m = _name_matches(ev, rules)
    return m.filter(F.col("_canonical").isNotNull()).select(
        "id",
        "event_name",
        "created_at",
        "app_name",
        F.col("_json_app").alias("json_app_name"),
        F.col("_canonical").alias("new_app_name"),
        F.col("_label").alias("new_label"),
    )


@F.pandas_udf(T.StringType())
def _bare_names(names: pd.Series) -> pd.Series:
    return names.map(lambda name: "".join(folded_words(name)), na_action="ignore")


def propose_rename_rules(ev: DataFrame, roster: DataFrame, rules: DataFrame) -> DataFrame:
    """App names in events that no rule repairs, with the roster apps that they may stand for.

    A name is looked at in the column and in the payload, unless it is an app's own
    or a rule's alias. Its candidates are the apps with a name of the same letters and
    digits, whatever the case, accents, character width and separators. Events are
    counted per exact name first; Python folds the distinct names only.
    """
    names = F.array_distinct(F.array_compact(F.array("app_name", J.text(J.object_payload(F.col("event_data")), "$.app_name"))))
    counted = ev.select(F.explode(names).alias("alias"), "created_at").groupBy("alias").agg(F.count(F.lit(1)).alias("events"), F.max("created_at").alias("last_seen"))
    keys = roster.select("position", app_key(roster).alias("app_key"), "app_id", "name", "extra_aliases")
    known = keys.select(F.col("app_key").alias("alias")).union(rules.select("alias"))
    forms = F.concat(F.array("app_key", "app_id", "name"), F.coalesce("extra_aliases", F.array().cast("array<string>")))
    folded = keys.select("position", "app_key", F.explode(forms).alias("form")).filter(F.col("form").isNotNull()).select("position", "app_key", _bare_names("form").alias("bare"))
    first = folded.filter(F.col("bare") != "").groupBy("bare", "app_key").agg(F.min("position").alias("position"))
    apps = first.groupBy("bare").agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "app_key"))), lambda a: a["app_key"]).alias("candidates"))
    open_names = counted.join(known, "alias", "left_anti").withColumn("bare", _bare_names("alias"))
    return open_names.join(apps, "bare", "left").select("alias", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"), "events", "last_seen")


def further_rules(proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """Rename rules for the proposals with exactly one candidate; they come after the existing ``rules``."""
    last = rules.agg(F.coalesce(F.max("priority"), F.lit(0))).first()[0]
    sure = global_ordinal(proposals.filter(F.size("candidates") == 1).select("alias", F.col("candidates")[0].alias("canonical")), [F.col("alias")], "_place")
    return sure.select((F.lit(last) + F.col("_place")).cast("int").alias("priority"), "alias", "canonical", F.lit(False).alias("label_from_payload"))


def reattribute_clicks(ev: DataFrame, emitter: str, url_pattern: str) -> DataFrame:
    """File portal clicks under the portal again and record the clicked app.

    Matches ``app_clicked`` rows not already under ``emitter`` whose payload
    ``page_url`` contains ``url_pattern`` ignoring case. They get
    ``app_name = emitter`` in column and payload, and payload
    ``clicked_app_name`` = the old one if non-empty, else the old payload
    ``app_name`` if non-empty, else JSON null (never the column).
    """
    candidate = (F.col("event_name") == F.lit(CLICK_EVENT)) & ~F.col("app_name").eqNullSafe(F.lit(emitter))
    staged = ev.withColumn("_payload", F.when(candidate, J.object_payload(F.col("event_data"))))
    payload = F.col("_payload")
    page_url = J.text(payload, "$.page_url")
    staged = staged.withColumn(
        "_hit", candidate & F.coalesce(F.lower(page_url).contains(url_pattern.lower()), F.lit(False))
    )
    hit = F.col("_hit")
    clicked = _first_nonempty(J.text(payload, "$.clicked_app_name"), J.text(payload, "$.app_name"))
    patch = {"app_name": F.lit(emitter).cast("variant"), "clicked_app_name": json_value(clicked)}
    new_payload = F.when(hit & payload.isNotNull(), merged_payload(payload, patch))
    return staged.select(
        *[
            F.when(hit, F.lit(emitter)).otherwise(F.col("app_name")).alias("app_name")
            if c == "app_name"
            else F.coalesce(new_payload, F.col("event_data")).alias("event_data")
            if c == "event_data"
            else F.col(c)
            for c in S.EVENT_COLUMNS
        ]
    )


def _with_timestamp_fix(ev: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Add ``_hit`` (the row qualifies), ``_raw`` (payload text) and ``_fixed`` (parsed time).

    Only rows before the cutoff parse their payload.
    """
    early = F.col("timestamp") < ntz(cutoff)
    staged = ev.withColumn("_early_payload", F.when(early, J.object_payload(F.col("event_data"))))
    staged = staged.withColumn("_raw", J.string_value(F.col("_early_payload"), "$.timestamp")).drop("_early_payload")
    return staged.withColumn("_hit", F.coalesce(early & (F.col("_raw") != ""), F.lit(False))).withColumn(
        "_fixed", wall_clock_text(F.col("_raw"))
    )


def repair_timestamps(ev: DataFrame, cutoff: dt.datetime = EPOCH) -> DataFrame:
    """Replace times before ``cutoff`` with the payload's own time text.

    The text loses every ``Z`` and has ``T`` as a space, keeps its fraction
    and ignores any offset. Rows whose text does not parse stay unchanged.
    """
    staged = _with_timestamp_fix(ev, cutoff)
    fixed = F.when(F.col("_hit") & F.col("_fixed").isNotNull(), F.col("_fixed")).otherwise(F.col("timestamp"))
    return staged.select(*[fixed.alias(c) if c == "timestamp" else F.col(c) for c in ev.columns])


def preview_timestamp_repair(ev: DataFrame, cutoff: dt.datetime = EPOCH) -> DataFrame:
    """Rows the timestamp repair would touch, with current, payload and new times."""
    return _with_timestamp_fix(ev, cutoff).filter(F.col("_hit")).select(
        "id",
        "app_name",
        "event_name",
        F.col("timestamp").alias("current_timestamp"),
        F.col("_raw").alias("json_timestamp"),
        F.col("_fixed").alias("new_timestamp"),
    )


def audit_timestamps(ev: DataFrame, cutoff: dt.datetime = EPOCH, phase: str | None = None) -> DataFrame:
    """Count, minimum and maximum of event times before ``cutoff``."""
    early = ev.filter(F.col("timestamp") < ntz(cutoff))
    cols = [
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    ]
    out = early.agg(*cols)
    return out if phase is None else out.select(F.lit(phase).alias("phase"), "*")


def _short_name(payload: Column, path: str) -> Column:
    """The field when it is a JSON string that fits a name column, else NULL."""
    name = J.string_value(payload, path)
    return F.when((name != "") & (F.length(name) <= MAX_TEXT), name)


def recover_misnamed_events(ev: DataFrame) -> DataFrame:
    """Give events filed under ``unknown`` back to the app that their payload names.

    The sender wrote ``app``, ``event`` and ``version`` for ``app_name``,
    ``event_name`` and ``app_version``. A row matches when its app column is
    ``unknown``, the payload has no ``app_name`` (or null) and ``app`` is a
    non-empty string of at most 255 characters. The event name follows under the
    same conditions, and the version is copied if there is no ``app_version``. The
    misnamed keys stay. Only rows under ``unknown`` parse their payload.
    """
    unknown = F.col("app_name") == F.lit(UNKNOWN)
    staged = ev.withColumn("_payload", F.when(unknown, J.object_payload(F.col("event_data"))))
    p = F.col("_payload")
    staged = staged.withColumn("_app", F.when(J.text(p, "$.app_name").isNull(), _short_name(p, "$.app")))
    renames = F.col("_app").isNotNull() & (F.col("event_name") == F.lit(UNKNOWN)) & J.text(p, "$.event_name").isNull()
    staged = staged.withColumn("_event", F.when(renames, _short_name(p, "$.event")))
    fields = p.cast("map<string,variant>")
    version = F.when(F.map_contains_key(fields, "version") & ~F.map_contains_key(fields, "app_version"), J.value(p, "$.version"))
    changes = F.map_filter(
        F.create_map(F.lit("app_name"), F.col("_app").cast("variant"), F.lit("event_name"), F.col("_event").cast("variant"), F.lit("app_version"), version),
        lambda _, v: v.isNotNull(),
    )
    others = F.map_filter(fields, lambda k, _: ~F.map_contains_key(F.col("_changes"), k))
    staged = staged.withColumn("_changes", F.when(F.col("_app").isNotNull(), changes))
    new = {
        "app_name": F.coalesce("_app", "app_name"),
        "event_name": F.coalesce("_event", "event_name"),
        "event_data": F.coalesce(F.when(F.col("_app").isNotNull(), F.to_json(F.map_concat(others, F.col("_changes")))), F.col("event_data")),
    }
    return staged.select(*[new[c].alias(c) if c in new else F.col(c) for c in ev.columns])


def delete_events(ev: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is false or NULL stay."""
    return ev.filter(~F.coalesce(where, F.lit(False)))
