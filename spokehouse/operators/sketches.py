"""Approximate aggregations using bounded-size sketches, which shuffle far less than exact ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from spokehouse.functions.emails import domain_or_null
from spokehouse.functions.times import month_start, year_start


def build_monthly_rider_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact trip count and a HyperLogLog sketch of riders for each month.

    A sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8 percent in 16 KB.
    """
    # Hash the names because sketches ignore the empty string, which is a valid user name here.
    rider_hash = when(isnotnull("user_name"), xxhash64("user_name"))
    return (
        trips.filter(isnotnull("starttime"))
        .groupBy(month_start("starttime").alias("month"))
        .agg(
            count("*").alias("number_of_trips"),
            hll_sketch_agg(rider_hash, precision).alias("riders"),
        )
    )


def estimate_riders(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into monthly, yearly and overall trip counts and distinct rider estimates."""
    grain = (
        when(isnotnull("month"), "month")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    return (
        sketches.withColumn("year", year_start("month"))
        .rollup("year", "month")
        .agg(
            F.sum("number_of_trips").alias("number_of_trips"),
            hll_sketch_estimate(hll_union_agg("riders")).alias("approx_users"),
        )
        .select(
            grain.alias("grain"),
            coalesce("month", "year").alias("period_start"),
            "number_of_trips",
            "approx_users",
        )
    )


def estimate_duration_quantiles(
    trips: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate monthly duration percentiles (``p<percentile>``) to within ``rank_error`` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        trips.filter(isnotnull("duration"))
        .groupBy(month_start("starttime").alias("ride_month"))
        .agg(
            count("*").alias("duration_count"),
            percentile_approx("duration", probabilities, round(1 / rank_error)).alias(
                "found"
            ),
        )
        .withColumns(
            {
                f"p{percentile}": col("found")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("found")
    )


def estimate_frequent_domains(
    contacts: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Estimate counts for email domains that make up at least ``min_support`` of all addresses.

    A single pass builds a frequent-items sketch per task, so the long tail of rare domains is never
    shuffled. The count error is at most ``min_support / 10`` of the total address count. The
    threshold is lowered by the same margin to avoid false negatives.
    """
    error_margin = min_support / 10
    # The sketch's error is at most 3.5 divided by the number of items it tracks.
    max_items_tracked = round(4 / error_margin)
    top_k = round(2 / min_support)
    sketch = call_function(
        "approx_top_k", col("domain"), lit(top_k), lit(max_items_tracked)
    )
    return (
        contacts.select(domain_or_null("email").alias("domain"))
        .dropna()
        .agg(count("*").alias("addresses"), sketch.alias("leaders"))
        .select("addresses", inline("leaders"))
        .filter(col("count") >= col("addresses") * (min_support - error_margin))
        .select(col("item").alias("domain"), col("count").alias("approx_count"))
    )
