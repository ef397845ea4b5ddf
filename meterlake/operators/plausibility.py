"""Per-meter plausibility limits, computed by iterative sigma clipping.

The limit is the mean of the readings plus a number of standard deviations. Each iteration drops the
readings above the limit and recomputes it, until no more are dropped.

Readings are not rescanned on each iteration. If the readings up to some value are all within their own
limit, adding higher ones cannot lower the limit below that value, so they are never dropped. This body
of the distribution, nearly all readings, is aggregated into one group; only tail values stay separate.

Each group is summarised by its `size`, `mean`, `variance` and `highest` value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterlake.operators.frames import aggregate_by, union_all
from meterlake.operators.joins import lookup_join
from meterlake.operators.medians import log_bin_sql
from meterlake.session import materialize

# Tolerance that keeps a zero-variance meter's readings below its limit.
LIMIT_MARGIN = 0.000001

_MOMENTS = {
    "size": "count(*)",
    "mean": "avg(kwh)",
    "variance": "var_pop(kwh)",
    "highest": "max(kwh)",
}


def compute_plausibility_limits(
    readings: DataFrame, num_stddevs: float = 4.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each meter's limit in at most `max_iterations` iterations. `rounds` is the number used."""
    limit_sql = f"mean + {num_stddevs} * sqrt(variance) + {LIMIT_MARGIN}"
    groups = materialize(_aggregate_body_and_tail(readings, limit_sql), "value-groups")

    initial_stats = aggregate_by(
        groups,
        ["meter_id"],
        **_pooled_moments_sql(),
        reading_count="sum(size)",
        rounds="0",
    )
    iteration_stats = [materialize(initial_stats, "limits")]
    for iteration in range(1, max_iterations + 1):
        unconverged = (
            iteration_stats[-1]
            .filter(f"highest > {limit_sql}")
            .selectExpr("meter_id", "reading_count", f"{limit_sql} AS cut")
        )
        if unconverged.isEmpty():
            break
        inliers = lookup_join(
            groups,
            unconverged,
            "meter_id",
            spread="highest",
            how="inner",
            where="highest <= cut",
        )
        clipped_stats = aggregate_by(
            inliers,
            ["meter_id", "reading_count"],
            **_pooled_moments_sql(),
            rounds=str(iteration),
        )
        iteration_stats.append(materialize(clipped_stats, "limits"))

    final_stats = union_all(iteration_stats).filter(
        f"highest <= {limit_sql} OR rounds = {max_iterations}"
    )
    return final_stats.selectExpr(
        "meter_id",
        "rounds",
        "size AS kept_count",
        "reading_count - size AS dropped_count",
        "mean AS mean_kwh",
        f"{limit_sql} AS limit_kwh",
        f"highest <= {limit_sql} AS converged",
    )


def _aggregate_body_and_tail(readings: DataFrame, limit_sql: str) -> DataFrame:
    """Return, per meter, one group for readings that cannot be clipped and one per distinct higher value."""
    values = materialize(
        readings.selectExpr("meter_id", "consumption_kwh AS kwh"), "meter-values"
    )
    bin_stats = aggregate_by(
        values, ["meter_id", expr(log_bin_sql("kwh", per_doubling=4))], **_MOMENTS
    )

    cumulative_window = (
        "OVER (PARTITION BY meter_id ORDER BY highest ROWS UNBOUNDED PRECEDING)"
    )
    cumulative_stats = bin_stats.selectExpr(
        "*", f"first(mean) {cumulative_window} AS origin"
    ).selectExpr(
        "meter_id",
        *(
            f"{sql} AS {name}"
            for name, sql in _pooled_moments_sql(cumulative_window).items()
        ),
    )
    longest_prefix = aggregate_by(
        cumulative_stats.filter(f"highest <= {limit_sql}"),
        ["meter_id"],
        body=f"max(struct({', '.join(_MOMENTS)}))",
    )
    body_stats = materialize(
        longest_prefix.selectExpr("meter_id", "body.*", "body.mean AS origin"),
        "meter-bodies",
    )

    joined_df = lookup_join(
        values,
        body_stats.select("meter_id", "highest", "origin"),
        "meter_id",
        spread="kwh",
    )
    tail_values = joined_df.filter("highest IS NULL OR kwh > highest").fillna(
        {"origin": 0}
    )
    return body_stats.unionByName(
        aggregate_by(tail_values, ["meter_id", "origin", "kwh"], **_MOMENTS).drop("kwh")
    )


def _pooled_moments_sql(window: str = "") -> dict[str, str]:
    """Return SQL aggregates that combine the statistics of multiple groups.

    Values are centred on the meter's `origin`, a typical value, to keep the variance numerically stable.
    """
    size = f"sum(size) {window}"
    mean_offset = f"sum(size * (mean - origin)) {window} / {size}"
    second_moment = f"sum(size * (variance + pow(mean - origin, 2))) {window} / {size}"
    return {
        "size": size,
        "mean": f"max(origin) {window} + {mean_offset}",
        "variance": f"greatest({second_moment} - pow({mean_offset}, 2), 0)",
        "highest": f"max(highest) {window}",
    }
