"""Loaders: landed exports appended to the raw change log, incrementally, with load state.

Delivery is at least once: a rerun after a stop may append rows again, and
``latest_versions`` absorbs the overlap. A watermark advances only after its rows were
appended, so a stop between the two never loses rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatline.operators.payments import ENTITY_KIND, with_clean_payload
from seatline.functions.columns import as_long, iso_date, json_object, text_struct
from seatline.session import materialize
from seatline.sources.tables import read_if_written

FACT_ENTITIES = ("orders", "order_items", "tickets", "refunds")
DIMENSION_ENTITIES = ("events", "venues", "metros", "instructors")
RAW_COLUMNS = ["entity", "key", "updated_at", "payload", "_loaded_at", "_run_id"]
STATE_SCHEMA = "source string, entity string, watermark timestamp, cursor string, updated_at timestamp"
SEARCH_DIMENSIONS = {
    "totals": ["date"],
    "page": ["date", "page"],
    "device_country": ["date", "device", "country"],
    "page_query": ["date", "page", "query"],
}


def null_non_finite(payload: Column) -> Column:
    """JSON text with bare NaN and infinity tokens written as null; the same words inside strings stay."""
    token = r"(?<![\w-])(?:-?Infinity|NaN)(?!\w)"
    tokens, parts = F.regexp_extract_all(payload, F.lit(token), F.lit(0)), F.split(payload, token)
    # A token is inside a string if an odd number of quotes stands before it, escaped ones aside.
    quotes = F.transform(parts, lambda p: F.length(F.regexp_replace(F.regexp_replace(p, r"(?s)\\.", ""), '[^"]', "")))

    def with_token(part: Column, i: Column) -> Column:
        inside = F.aggregate(F.slice(quotes, F.lit(1), i + 1), F.lit(0), lambda a, q: a + q) % 2 == 1
        return F.concat(part, F.when(i == F.size(tokens), "").when(inside, F.get(tokens, i)).otherwise("null"))

    return F.when(payload.rlike(token), F.array_join(F.transform(parts, with_token), "")).otherwise(payload)


def append_raw(rows: DataFrame, path: str, run_id: str, loaded_at: dt.datetime) -> int:
    """Append rows to the raw table at ``path``, partitioned by load day, clustered by key.

    Empty input writes nothing. Returns the number of rows appended.
    """
    out = rows.select(
        "entity", "key", "updated_at", null_non_finite(F.col("payload")).alias("payload"),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"), F.lit(run_id).alias("_run_id"),
    ).withColumn("load_day", F.to_date("_loaded_at"))
    if out.isEmpty():
        return 0
    written = Observation()  # counts what is written; below the range partitioning, its sample would count too
    out.repartitionByRange("entity", "key").sortWithinPartitions("entity", "key").observe(written, F.count(F.lit(1)).alias("rows")).write.mode(
        "append").partitionBy("load_day").parquet(path)
    return written.get["rows"]


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Current load state, one row per source and entity: the newest write (the state table is append-only)."""
    hist = read_if_written(spark, path)
    if hist is None:  # a first run
        return spark.createDataFrame([], STATE_SCHEMA)
    rest = ("watermark", "cursor", "updated_at")
    return hist.groupBy("source", "entity").agg(F.max(F.struct("written_at", *rest)).alias("newest")).select(
        "source", "entity", *(f"newest.{c}" for c in rest))


def write_state(state: DataFrame, path: str, written_at: dt.datetime) -> None:
    """Append a complete new state version; earlier versions stay as history."""
    state.withColumn("written_at", F.lit(written_at).cast("timestamp")).coalesce(1).write.mode("append").parquet(path)


def advance_state(state: DataFrame, source: str, taken: DataFrame, now: dt.datetime) -> DataFrame:
    """New watermark per entity: the newest version it took (entities with nothing keep theirs)."""
    new = taken.groupBy("entity").agg(F.max("updated_at").alias("watermark")).select(
        F.lit(source).alias("source"), "entity", "watermark", F.lit(None).cast("string").alias("cursor"),
        F.lit(now).cast("timestamp").alias("updated_at"))
    kept = state.where(F.col("source") == source).join(new.select("entity"), "entity", "left_anti")
    other = state.where(F.col("source") != source)
    return other.unionByName(kept.select(*new.columns)).unionByName(new)


def select_shop_increment(landed: DataFrame, state: DataFrame) -> DataFrame:
    """Facts: versions later than their watermark less 2 hours. Dimensions: everything."""
    wm = state.where(F.col("source") == "shop").select(F.col("entity").alias("_e"), "watermark")
    j = landed.join(F.broadcast(wm), F.col("entity") == F.col("_e"), "left")
    fact = F.col("entity").isin(*FACT_ENTITIES)
    take = ~fact | F.col("watermark").isNull() | (F.col("updated_at") > F.col("watermark") - F.expr("INTERVAL 2 HOURS"))
    return j.where(take).select("entity", "key", "updated_at", "payload")


def ingest_shop_exports(spark: SparkSession, landed: DataFrame, raw_path: str, state_path: str,
                        run_at: dt.datetime, run_id: str | None = None) -> int:
    """One loader run: select the increment, append it, then advance the watermarks."""
    run_id = run_id or f"shop-{run_at:%Y%m%dT%H}-{uuid.uuid4().hex[:8]}"
    state = _materialized_state(spark, state_path)
    taken = select_shop_increment(landed, state)
    n = append_raw(taken, raw_path, run_id, run_at)
    if n:
        write_state(advance_state(state, "shop", taken, run_at), state_path, run_at)
    return n


def _materialized_state(spark: SparkSession, path: str) -> DataFrame:
    """The state table, read fully before it is appended to (one row per entity or property)."""
    rows = read_state(spark, path).collect()
    return spark.createDataFrame(rows, STATE_SCHEMA)


def select_payment_increment(landed: DataFrame, state: DataFrame, mode: str) -> DataFrame:
    """Full: everything. Incremental: versions at or after the watermark less 1 day; an
    entity without a watermark refuses the run."""
    if mode == "full":
        return landed
    wm = state.where(F.col("source") == "payments").select(F.col("entity").alias("_e"), "watermark")
    missing = landed.select("entity").distinct().join(wm, F.col("entity") == F.col("_e"), "left_anti").collect()
    if missing:
        raise ValueError(f"incremental payment load without a watermark for {sorted(r[0] for r in missing)}")
    j = landed.join(F.broadcast(wm), F.col("entity") == F.col("_e"))
    return j.where(F.col("updated_at") >= F.col("watermark") - F.expr("INTERVAL 1 DAY")).select(*landed.columns)


def payment_rows(taken: DataFrame) -> DataFrame:
    """Stored form of payment objects: key is the object id, version its created time, payload sanitized."""
    parsed = taken.withColumn("_o", json_object(F.col("payload"), text_struct(["id", "created"])))
    return with_clean_payload(parsed).select(
        "entity",
        F.coalesce("_o.id", "key").alias("key"),
        F.coalesce(F.timestamp_seconds(as_long("_o.created")), F.col("updated_at")).alias("updated_at"),
        "payload",
    )


def ingest_payments(spark: SparkSession, landed: DataFrame, raw_path: str, state_path: str, mode: str,
                    run_at: dt.datetime, run_id: str | None = None) -> int:
    if mode not in ("full", "incremental"):
        raise ValueError(mode)
    run_id = run_id or f"payments-{run_at:%Y%m%dT%H}-{uuid.uuid4().hex[:8]}"
    state = _materialized_state(spark, state_path)
    taken = select_payment_increment(landed.where(F.col("entity").isin(*ENTITY_KIND)), state, mode)
    stored = materialize(payment_rows(taken), "payments")  # appending reads its rows more than once
    n = append_raw(stored, raw_path, run_id, run_at)
    if n:
        write_state(advance_state(state, "payments", taken, run_at), state_path, run_at)
    return n


def search_key(entity: str) -> Column:
    names = SEARCH_DIMENSIONS[entity]
    return F.lower(F.sha1(F.concat_ws("|", F.col("_p.property"), F.lit(",".join(names)), *[F.col(f"_p.{n}") for n in names])))


def select_search_increment(landed: DataFrame, state: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows whose payload date lies from the property's watermark less 3 days (480 days
    before ``as_of`` on a first run) to ``as_of`` less 2 days."""
    fields = ["property", "date", "page", "query", "device", "country", "clicks", "impressions", "ctr", "position"]
    p = landed.select("*", json_object(F.col("payload"), text_struct(fields)).alias("_p")).where(F.col("_p").isNotNull())
    wm = state.where(F.col("source") == "search").select(F.col("entity").alias("_prop"), "watermark")
    j = p.join(F.broadcast(wm), F.col("_p.property") == F.col("_prop"), "left")
    d = iso_date(F.col("_p.date"))
    start = F.coalesce(F.date_sub(F.to_date("watermark"), 3), F.lit(as_of - dt.timedelta(days=480)))
    return j.where((d >= start) & (d <= F.lit(as_of - dt.timedelta(days=2))))


def search_rows(taken: DataFrame) -> DataFrame:
    metric = lambda n: F.coalesce(F.col(f"_p.{n}").try_cast("double"), F.lit(0.0))
    key = F.lit(None).cast("string")
    for ent in SEARCH_DIMENSIONS:
        key = F.when(F.col("entity") == ent, search_key(ent)).otherwise(key)
    payload = F.to_json(F.struct(
        F.col("_p.property").alias("property"),
        *(F.col(f"_p.{n}").alias(n) for n in ("date", "page", "query", "device", "country")),
        F.coalesce(F.col("_p.clicks").try_cast("bigint"), F.lit(0)).alias("clicks"),
        F.coalesce(F.col("_p.impressions").try_cast("bigint"), F.lit(0)).alias("impressions"),
        metric("ctr").alias("ctr"), metric("position").alias("position"),
    ))
    return taken.select("entity", key.alias("key"), "updated_at", payload.alias("payload"))


def ingest_search_stats(spark: SparkSession, landed: DataFrame, raw_path: str, state_path: str, as_of: dt.date,
                        run_at: dt.datetime, run_id: str | None = None) -> int:
    run_id = run_id or f"search-{run_at:%Y%m%d}-{uuid.uuid4().hex[:8]}"
    state = _materialized_state(spark, state_path)
    taken = select_search_increment(landed, state, as_of)
    n = append_raw(search_rows(taken), raw_path, run_id, run_at)
    if n:
        per_prop = taken.select(F.col("_p.property").alias("entity"), iso_date(F.col("_p.date")).cast("timestamp").alias("updated_at"))
        write_state(advance_state(state, "search", per_prop, run_at), state_path, run_at)
    return n
