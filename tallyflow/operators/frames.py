"""Build chart history and feed health metrics from the frames received by open dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tallyflow.functions.measures import gauge, health_band, or_zero
from tallyflow.functions.payloads import evaluate_once, parse_json_object
from tallyflow.functions.times import millis_between
from tallyflow.operators.ordered import MergeableAggregate, with_window_aggregates
from tallyflow.operators.ranking import top_per_group
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import DOUBLE, EVENT_TYPES, STRING, struct_of

HISTORY_POINTS = 60
STALL_MS = 1500

_KINDS = ("snapshot", "ping", "broken")
_FRAME_ORDER = ("received_at", "frame_id")
_FRAME = struct_of(
    type=STRING,
    ts=STRING,
    event_type_counts=MapType(STRING, DOUBLE),
    purchase_total_usd=DOUBLE,
    error_rate=DOUBLE,
)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Replace `payload` with its `kind` ('ping', 'snapshot' or 'broken') and snapshot fields."""
    frame = F.col("_frame")
    kind = (
        F.when(frame["type"] == "ping", "ping")
        .when(frame["event_type_counts"].isNotNull(), "snapshot")
        .otherwise("broken")
    )
    return evaluate_once(
        frames, "_frame", parse_json_object(F.col("payload"), _FRAME)
    ).select(
        *(name for name in frames.columns if name != "payload"),
        kind.alias("kind"),
        frame["ts"].alias("ts_text"),
        frame["event_type_counts"].alias("counts"),
        frame["purchase_total_usd"].alias("purchase_usd"),
        frame["error_rate"].alias("error_rate"),
    )


def build_chart_history(
    frames: DataFrame, max_points: int = HISTORY_POINTS
) -> DataFrame:
    """Flatten each connection's last `max_points` snapshots to chart points, oldest at position 1."""
    snapshots = decode_frames(frames).where(F.col("kind") == "snapshot")
    newest_first = [F.desc(name) for name in _FRAME_ORDER]
    position_window = Window.partitionBy("connection_id").orderBy(*_FRAME_ORDER)
    total = F.aggregate(
        F.map_values("counts"), F.lit(0.0), lambda acc, x: acc + or_zero(x)
    )
    return top_per_group(
        snapshots, ["connection_id"], newest_first, max_points, "age"
    ).select(
        "connection_id",
        F.row_number().over(position_window).alias("position"),
        "frame_id",
        "ts_text",
        *(
            or_zero(F.try_element_at("counts", F.lit(name))).alias(name)
            for name in EVENT_TYPES
        ),
        total.alias("total"),
        "purchase_usd",
        "error_rate",
        gauge(F.col("error_rate")).alias("gauge"),
        health_band(F.col("error_rate")).alias("band"),
    )


def summarize_feed_health(frames: DataFrame, stall_ms: int = STALL_MS) -> DataFrame:
    """Summarize frame counts by kind and the gaps between snapshots for each connection."""
    kind = F.col("kind")
    is_snapshot = F.col("kind") == "snapshot"
    window = SplitWindow.sampled(frames, ["connection_id"], _FRAME_ORDER)
    decoded = decode_frames(frames).withColumn("is_empty", F.size("counts") == 0)
    running_aggs = {
        "last_snapshot_at": MergeableAggregate(
            F.max, F.when(is_snapshot, F.col("received_at"))
        )
    }
    gap_ms = F.when(is_snapshot, millis_between("last_snapshot_at", "received_at"))
    return (
        with_window_aggregates(decoded, window, running_aggs, inclusive=False)
        .groupBy("connection_id")
        .agg(
            *(F.count_if(kind == name).alias(f"{name}_count") for name in _KINDS),
            F.count_if(is_snapshot & F.col("is_empty")).alias("empty_count"),
            F.count_if(gap_ms >= stall_ms).alias("stall_count"),
            F.max(gap_ms).alias("max_gap_ms"),
        )
    )
