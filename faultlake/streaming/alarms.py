"""Streaming alarm detection: alarm floods, chattering sensors and warning escalations.

A reading can arrive months late and still change a result. Without a watermark, Spark's state
store would have to hold the full history, so these jobs keep it in date-partitioned journal tables.
Each micro-batch is journaled, and only the results it affects are recomputed and upserted.
Journal keys include the batch ID, which makes replays idempotent.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.analytics.precursors import find_escalations
from faultlake.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    slot_index,
    slot_start,
    interval_lit,
)
from faultlake.functions.messages import has_known_level, is_error
from faultlake.operators.joins import lookup
from faultlake.operators.sessions import sessionise, merge_spans, aggregate_slot_spans
from faultlake.storage.definition import Definition, by_day, by_month
from faultlake.storage.parquet import ParquetTable
from faultlake.storage.scratch import measured_snapshot, snapshot
from faultlake.streaming.runner import StreamJob
from faultlake.warehouse import Warehouse

_SPAN_DDL = (
    "started_at timestamp_ntz, ended_at timestamp_ntz, messages bigint, errors bigint"
)

FLOOD_STEP = timedelta(minutes=5)
FLOOD_JOURNAL = Definition(
    "live.flood_journal",
    "equipment_id bigint, sensor_id bigint, ts_utc timestamp_ntz, messages bigint, errors bigint,"
    " filed_in date, batch_id bigint",
    key=("batch_id", "sensor_id", "ts_utc", "filed_in"),
    layout=by_day("filed_in"),
)
FLOODS = Definition(
    "live.alarm_floods",
    "equipment_id bigint, period_start timestamp_ntz, messages bigint, errors bigint,"
    " sensors bigint",
    key=("equipment_id", "period_start"),
    layout=by_month("period_start"),
)

BURST_GAP = MINUTE
_MAX_MONTH_SENTINEL = 2**31
BURST_JOURNAL = Definition(
    "live.burst_journal",
    f"sensor_id bigint, slot bigint, {_SPAN_DDL}, batch_id bigint",
    key=("batch_id", "sensor_id", "slot"),
    layout=by_day("date(started_at)"),
)
SENSOR_BURSTS = Definition(
    "live.sensor_bursts",
    f"sensor_id bigint, {_SPAN_DDL}",
    key=("sensor_id", "ended_at"),
    layout=by_month("ended_at"),
)

ESCALATION_JOURNAL = Definition(
    "live.escalation_journal",
    "id string, type_msg string, sensor_id bigint, ts_utc timestamp_ntz, filed_in date,"
    " batch_id bigint",
    key=("batch_id", "id", "filed_in"),
    layout=by_day("filed_in"),
)
ESCALATIONS = Definition(
    "live.warning_escalations",
    "warning_id string, sensor_id bigint, warned_at timestamp_ntz, error_id string,"
    " delay_seconds double",
    key=("warning_id",),
    optional=("error_id", "delay_seconds"),
    layout=by_month("warned_at"),
)


def alarm_floods(
    readings: DataFrame, warehouse: Warehouse, limit: int = 10
) -> StreamJob:
    """Alert on equipment with over ``limit`` messages in a 10-minute window (5-minute slide)."""
    journal = warehouse.table(FLOOD_JOURNAL)
    floods_table = warehouse.table(FLOODS)
    ts = F.col("ts_utc")
    period_start = F.col("period_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot_counts = (
            warehouse.bronze()
            .locate(batch_df)
            .withColumn("ts_utc", slot_start(slot_index(ts, FLOOD_STEP), FLOOD_STEP))
            .groupBy("equipment_id", "sensor_id", "ts_utc")
            .agg(*_count_aggregates())
        )
        affected_periods = (
            _journal_batch_and_load_context(
                journal, batch_id, slot_counts, "equipment_id", FLOOD_STEP
            )
            .withColumn(
                "period_start", F.explode(F.array(ts - interval_lit(FLOOD_STEP), ts))
            )
            .filter(_is_affected(period_start))
        )
        # Distinct counts are expensive, so count sensors only for the few periods over the limit.
        floods = (
            affected_periods.groupBy(*FLOODS.key)
            .agg(*_sum_aggregates())
            .filter(F.col("messages") > limit)
        )
        floods = snapshot(floods)
        flood_sensors = lookup(
            affected_periods.select(*FLOODS.key, "sensor_id"), floods, FLOODS.key
        )
        sensor_count = F.count_distinct("sensor_id").alias("sensors")
        floods_table.amend(flood_sensors.groupBy(*floods.columns).agg(sensor_count))

    return StreamJob("alarm_floods", warehouse, _select_events(readings), process_batch)


def chattering_sensors(
    readings: DataFrame, warehouse: Warehouse, min_messages: int = 5
) -> StreamJob:
    """Track sensor bursts: sessions of ``min_messages`` or more with gaps of at most a minute.

    Stored bursts near a batch's rows are replaced, because a late row may extend or merge them.
    Other batches' per-minute spans are read from the journal for the days those rows and bursts
    cover.
    """
    journal = warehouse.table(BURST_JOURNAL)
    bursts_table = warehouse.table(SENSOR_BURSTS)
    start = F.col("started_at")
    end = F.col("ended_at")
    # A session too short to be stored as a burst lies within this margin of any row extending it.
    margin = interval_lit(BURST_GAP * (min_messages + 1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_spans, first_month = measured_snapshot(
            aggregate_slot_spans(
                batch_df, ["sensor_id"], "ts_utc", BURST_GAP, *_count_aggregates()
            ),
            F.min(F.year(start - margin) * 100 + F.month(start - margin)),
            spark=warehouse.spark,
        )
        if first_month is None:
            return
        has_history = journal.has_data()
        journal.amend(batch_spans.withColumn("batch_id", F.lit(batch_id)))
        if not has_history:
            bursts_table.amend(_detect_bursts(batch_spans, min_messages))
            return
        affected_bounds = snapshot(
            _get_daily_bounds(batch_spans, start - margin, end + margin)
        )
        stale_bursts = snapshot(
            _filter_overlapping(
                bursts_table.read(range(first_month, _MAX_MONTH_SENTINEL)),
                affected_bounds,
            )
        )
        context_bounds, days = measured_snapshot(
            _get_daily_bounds(
                _select_intervals(batch_spans).union(_select_intervals(stale_bursts)),
                start - margin,
                end + margin,
            ),
            F.collect_set(F.unix_date("day")),
        )
        other_batches = journal.read(days).filter(F.col("batch_id") != batch_id)
        # A per-minute span lies within one day, so the join cannot produce duplicates.
        context_spans = _join_daily_overlaps(
            other_batches.select(*batch_spans.columns), context_bounds
        )
        bursts_table.amend(
            _filter_overlapping(
                _detect_bursts(batch_spans.union(context_spans), min_messages),
                affected_bounds,
            ),
            stale_bursts,
        )

    return StreamJob(
        "chattering_sensors", warehouse, _select_events(readings), process_batch
    )


def warning_escalations(
    readings: DataFrame, warehouse: Warehouse, horizon: timedelta = HOUR
) -> StreamJob:
    """Match each warning to the sensor's next error within ``horizon``, if one has arrived."""
    journal = warehouse.table(ESCALATION_JOURNAL)
    escalations_table = warehouse.table(ESCALATIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_history = journal.has_data()
        context_df = _journal_batch_and_load_context(
            journal, batch_id, batch_df, "sensor_id", horizon
        )
        relevant_events = context_df.filter(is_error() | _is_affected(F.col("ts_utc")))
        daily_events = relevant_events.select(*batch_df.columns, "filed_in")
        # Without history, these rows only filter the batch snapshot and need no new snapshot.
        daily_events = snapshot(daily_events) if has_history else daily_events
        escalations_table.amend(
            find_escalations(daily_events, horizon, within=["filed_in"])
        )

    events = _select_events(readings.filter(has_known_level()), "id")
    return StreamJob("warning_escalations", warehouse, events, process_batch)


def _select_events(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select event columns on the stream, since a micro-batch cannot prune source columns."""
    return readings.select("sensor_id", "type_msg", "ts_utc", *extra_cols)


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("messages"), F.count_if(is_error()).alias("errors")]


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("messages", "errors")]


def _detect_bursts(minutes: DataFrame, min_messages: int) -> DataFrame:
    """Merge per-minute spans from any batches into sensor sessions of at least ``min_messages``.

    Most sessions are short and far from midnight, so they are filtered out early. Only the rest
    are materialized and sorted across days.
    """
    is_burst = F.col("messages") >= min_messages
    gap = interval_lit(BURST_GAP)
    near_midnight = day_of(F.col("started_at") - gap) != day_of(F.col("ended_at") + gap)
    candidates = snapshot(_sessionize_by_day(minutes).filter(is_burst | near_midnight))
    sessionized_df = sessionise(candidates, ["sensor_id"], BURST_GAP)
    return merge_spans(
        sessionized_df, ["sensor_id", "session"], *_sum_aggregates()
    ).filter(is_burst)


def _sessionize_by_day(minutes: DataFrame) -> DataFrame:
    """Build sessions per sensor and day in one shuffle, each identified by its first ``slot``."""
    partition_cols = ["sensor_id", "day"]
    partitioned_df = (
        minutes.withColumn("day", day_of("started_at"))
        .dropna(subset=partition_cols)
        .repartition(*partition_cols)
    )
    window = Window.partitionBy(*partition_cols).orderBy("started_at", "ended_at")
    # Several batches may have recorded the same minute, so spans can overlap.
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("started_at") - max_prev_end <= interval_lit(BURST_GAP)
    marked_df = partitioned_df.withColumn(
        "slot", F.when(continues_session, None).otherwise(F.col("slot"))
    )
    sessionized_df = marked_df.withColumn("slot", F.max("slot").over(window))
    return merge_spans(
        sessionized_df, [*partition_cols, "slot"], *_sum_aggregates()
    ).drop("day")


def _select_intervals(rows: DataFrame) -> DataFrame:
    return rows.select("sensor_id", "started_at", "ended_at")


def _get_daily_bounds(rows: DataFrame, since: Column, until: Column) -> DataFrame:
    """Return the earliest start and latest end of each sensor's intervals overlapping each day."""
    daily_intervals = rows.withColumn("day", _explode_date_range(since, until))
    return daily_intervals.groupBy("sensor_id", "day").agg(
        F.min(since).alias("since"), F.max(until).alias("until")
    )


def _filter_overlapping(spans: DataFrame, daily_bounds: DataFrame) -> DataFrame:
    """Return the distinct spans that overlap their sensor's daily bounds."""
    return _join_daily_overlaps(spans, daily_bounds).distinct()


def _join_daily_overlaps(spans: DataFrame, daily_bounds: DataFrame) -> DataFrame:
    """Return each span once for every day on which it overlaps its sensor's bounds."""
    daily_spans = spans.withColumn(
        "day", _explode_date_range(F.col("started_at"), F.col("ended_at"))
    )
    overlapping = lookup(daily_spans, daily_bounds, ["sensor_id", "day"]).filter(
        "started_at <= until AND ended_at >= since"
    )
    return overlapping.select(*spans.columns)


def _journal_batch_and_load_context(
    journal: ParquetTable,
    batch_id: int,
    rows: DataFrame,
    key: str,
    lookahead: timedelta,
) -> DataFrame:
    """Journal a batch and return the journal rows needed to recompute the results it affects.

    A result depends on rows with the same key from its timestamp to ``lookahead`` later. Rows just
    after midnight are also written to the previous day, so each partition is self-contained. All
    rows of the current batch are needed, so only other batches are joined to the affected bounds.
    """
    ts = F.col("ts_utc")
    daily_rows, days = measured_snapshot(
        rows.withColumn(
            "filed_in", _explode_date_range(ts - interval_lit(lookahead), ts)
        ),
        journal.definition.partitions(),
        spark=journal.spark,
    )
    grouped = daily_rows.groupBy(key, "filed_in")
    affected_bounds = grouped.agg(
        (F.min(ts) - interval_lit(lookahead)).alias("since"), F.max(ts).alias("until")
    )
    has_history = journal.has_data()
    journal_df = daily_rows.withColumn("batch_id", F.lit(batch_id))
    journal.amend(journal_df)
    if has_history:
        journal_df = journal.read(days)
        affected_bounds = snapshot(affected_bounds)
    is_current_batch = F.col("batch_id") == batch_id
    current_batch = journal_df.filter(is_current_batch & F.isnotnull(key))
    other_batches = lookup(
        journal_df.filter(~is_current_batch), affected_bounds, [key, "filed_in"]
    )
    context_df = other_batches.filter(
        ts.between(F.col("since"), F.col("until") + interval_lit(lookahead))
    )
    return current_batch.withColumns(
        {"since": ts - interval_lit(lookahead), "until": ts}
    ).unionByName(context_df)


def _is_affected(result_time: Column) -> Column:
    """Check whether ``result_time`` is within a row's affected bounds and on its partition date."""
    in_range = result_time.between(F.col("since"), F.col("until"))
    return in_range & (day_of(result_time) == F.col("filed_in"))


def _explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(F.unix_date(day_of(start)), F.unix_date(day_of(end)))
    return F.explode(F.transform(epoch_days, F.date_from_unix_date))
