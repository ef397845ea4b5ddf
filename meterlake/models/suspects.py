"""Unsupervised ranking of meters for inspection, based on deviation from their peer group.

Each meter is described by a few scale-invariant signals, each of which increases with a type of
fault or tampering. Baselines are estimated per peer group: the median of each signal and the mean
absolute deviation from that median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from meterlake.functions.parsing import finite_or_null
from meterlake.functions.times import SLOTS_PER_DAY
from meterlake.models.fault_classifier import FLOOR_KWH
from meterlake.operators.consumption import with_day_and_slot
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.operators.medians import grouped_median
from meterlake.operators.numbering import add_row_numbers
from meterlake.operators.star import join_meters
from meterlake.session import materialize

# Maps each signal to its minimum spread, so that a tiny deviation within a very uniform peer group
# does not produce a high score.
SIGNALS = {
    "spikes": 0.1,
    "zero_readings": 0.05,
    "stuck_days": 0.02,
    "estimated_readings": 0.02,
    "recent_drop": 0.05,
    "drop_in_some_hours": 0.05,
    "growing_jitter": 0.05,
    "below_rating": 0.3,
}

RECENT_DAYS = 7
PARTS_OF_DAY = 6

# Peer group baselines are shrunk toward the global baseline, which is weighted as this many extra peers.
POOLED_PEERS = 20

# A day counts as stuck if it has at least this many readings and most equal their adjacent readings.
STUCK_READINGS = 12

# Scores are discounted for small samples: a meter with this many readings (two days) has its score halved.
HALF_CONFIDENCE_READINGS = 96


def meter_signals(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute one column per signal for each registered meter with readings. Unknown signals are null."""
    is_recent = f"datediff(max(date) OVER (PARTITION BY meter_id), date) < {RECENT_DAYS} AS is_recent"

    def weighted_mean_sql(metric: str) -> str:
        return f"try_divide(sum({metric} * uses), sum(uses))"

    def recent_drop_sql(metric: str) -> str:
        """Build SQL for the earlier median minus the recent one. Medians are robust to weekends and short absences."""
        return f"median({metric}) FILTER (WHERE NOT is_recent) - median({metric}) FILTER (WHERE is_recent)"

    day_part_drops = ", ".join(
        recent_drop_sql(f"level_{part}") for part in range(PARTS_OF_DAY)
    )
    signals = aggregate_by(
        _compute_daily_stats(readings).selectExpr("*", is_recent),
        ["meter_id"],
        reading_count="sum(readings)",
        spikes=weighted_mean_sql("unevenness"),
        zero_readings="1 - sum(uses) / sum(readings)",
        stuck_days="avg(int(is_stuck))",
        estimated_readings="sum(estimates) / sum(readings)",
        recent_drop=recent_drop_sql("level"),
        drop_in_some_hours=f"greatest({day_part_drops}) - greatest({recent_drop_sql('level')}, 0)",
        growing_jitter=recent_drop_sql(
            f"IF(is_stuck, NULL, -ln(jitter + {FLOOR_KWH}))"
        ),
        overall_level=weighted_mean_sql("level"),
    )
    enriched = join_meters(signals, meters, "account_id", "meter_type", "base_load_kw")
    return enriched.selectExpr(
        "*", "ln(base_load_kw / 2) - overall_level AS below_rating"
    )


def _compute_daily_stats(readings: DataFrame) -> DataFrame:
    """Compute each meter-day's mean log consumption (overall and by day part) and reading-to-reading variation."""
    # Exclude zeros: they have their own signal and would dominate the others.
    nonzero_kwh = "nullif(consumption_kwh, 0)"
    day_window = "OVER (PARTITION BY meter_id, date ORDER BY read_timestamp)"
    log_readings = with_day_and_slot(readings).selectExpr(
        "*", f"ln({nonzero_kwh} + {FLOOR_KWH}) AS size"
    )
    day_part_expr = f"slot DIV {SLOTS_PER_DAY // PARTS_OF_DAY}"
    return aggregate_by(
        log_readings.selectExpr(
            "*",
            f"abs(size - (lag(size) {day_window} + lead(size) {day_window}) / 2) AS step",
        ),
        ["meter_id", "date"],
        readings="count(*)",
        uses="count(size)",
        estimates="count_if(is_estimated)",
        level="avg(size)",
        unevenness=f"ln((sqrt(avg(pow({nonzero_kwh}, 2))) + {FLOOR_KWH}) / (avg({nonzero_kwh}) + {FLOOR_KWH}))",
        jitter="median(step)",
        is_stuck=f"count(step) >= {STUCK_READINGS} AND median(step) = 0",
        **{
            f"level_{part}": f"avg(size) FILTER (WHERE {day_part_expr} = {part})"
            for part in range(PARTS_OF_DAY)
        },
    )


def with_peer_group(signals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `peers`, a peer group key built from the customer segment and meter type."""
    segments = customers.select("account_id", "segment")
    enriched = lookup_join(
        signals, segments, "account_id", spread="meter_id", lanes=LOW_SALT_FACTOR
    )
    return materialize(
        enriched.selectExpr("*", "to_json(struct(segment, meter_type)) AS peers"),
        "meter-signals",
    )


def compute_peer_baselines(signal_values: DataFrame) -> DataFrame:
    """Compute the `median` and `spread` per `norm` (peer group and signal), using shrinkage for small groups."""
    peer_and_pooled = signal_values.selectExpr(
        "meter_id", "signal", "value", "explode(array(norm, signal)) AS norm"
    )
    medians = materialize(
        grouped_median(peer_and_pooled, ["norm"], "value"), "peer-medians"
    )
    with_medians = lookup_join(peer_and_pooled, medians, "norm", spread="meter_id")
    baselines = aggregate_by(
        with_medians,
        ["signal", "norm", "count", "median"],
        spread="avg(abs(value - median))",
    )

    def shrinkage_sql(metric: str) -> str:
        pooled_expr = (
            f"max(IF(norm = signal, {metric}, NULL)) OVER (PARTITION BY signal)"
        )
        return f"(count * {metric} + {POOLED_PEERS} * {pooled_expr}) / (count + {POOLED_PEERS}) AS {metric}"

    return materialize(
        baselines.selectExpr("norm", shrinkage_sql("median"), shrinkage_sql("spread")),
        "peer-norms",
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest `verdict` for each tested meter."""
    return aggregate_by(verdicts, ["meter_id"], verdict="max_by(verdict, verdict_id)")


def rank_suspects(
    readings: DataFrame, meters: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank meters with readings by descending anomaly score and report each one's top contributing signal.

    The score is the L2 norm of a meter's positive deviations from its peer group medians, each scaled
    by the peer group spread.
    """
    id_columns = ["meter_id", "account_id", "reading_count"]
    values = (
        with_peer_group(meter_signals(readings, meters), customers)
        .unpivot([*id_columns, "peers"], list(SIGNALS), "signal", "value")
        .filter(finite_or_null("value").isNotNull())
        .selectExpr("*", "concat(peers, signal) AS norm")
    )
    min_spread = (
        "map("
        + ", ".join(f"'{signal}', {minimum}" for signal, minimum in SIGNALS.items())
        + ")[signal]"
    )
    excess = f"greatest(value - median, 0) / greatest(spread, {min_spread}) AS excess"
    confidence = f"reading_count / (reading_count + {HALF_CONFIDENCE_READINGS})"
    scored = aggregate_by(
        lookup_join(
            values, compute_peer_baselines(values), "norm", spread="meter_id"
        ).selectExpr("*", excess),
        id_columns,
        score=f"round(sqrt(sum(excess * excess)) * {confidence}, 6)",
        worst="max(struct(round(excess, 6), signal, value, median))",
    )
    return add_row_numbers(
        scored, "suspicion_rank", [desc("score"), "meter_id"]
    ).selectExpr(
        "suspicion_rank",
        *id_columns,
        "score",
        "worst.signal AS main_signal",
        "worst.value AS signal_value",
        "worst.median AS peer_value",
    )
