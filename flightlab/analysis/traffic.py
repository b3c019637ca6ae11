"""Flight counts by carrier, calendar field, airport and state.

Codes are not normalized, and cancelled and duplicate flights are included in the counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.flights import has_status
from flightlab.operators.quantiles import describe_measure
from flightlab.operators.ranking import top_k_rows
from flightlab.operators.reshape import ensure_groups, stack_variants, stack_aggregates
from flightlab.operators.sampling import DEFAULT_SEED, FOLD_COUNT, assign_folds
from flightlab.schema import CALENDAR_COLUMNS

LOCATION_COLUMNS = ("origin", "dest", "origin_state_abr")
AIRPORT_ROLES = ("origin", "dest")


def count_flights(flights: DataFrame, *keys: str) -> DataFrame:
    """Count flights grouped by ``keys``, treating null as its own group."""
    return flights.groupBy(*keys).agg(F.count("*").alias("n_flights"))


def count_by_dimension(
    flights: DataFrame, columns: Sequence[str], value_col: str = "level"
) -> DataFrame:
    """Count flights per value of each column in one scan; ``dimension`` holds the column name."""
    return count_flights(
        flights.unpivot([], list(columns), "dimension", value_col),
        "dimension",
        value_col,
    )


def calendar_counts(flights: DataFrame) -> DataFrame:
    """Count flights by year, by month, by day of month and by day of week."""
    return count_by_dimension(flights, CALENDAR_COLUMNS)


def place_counts(flights: DataFrame) -> DataFrame:
    """Count flights by origin, by destination and by origin state."""
    return count_by_dimension(flights, LOCATION_COLUMNS, "code")


def top_k_by_flight_count(flights: DataFrame, key: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` non-null values of ``key`` by flight count, breaking ties by value."""
    counts = count_flights(flights.filter(F.col(key).isNotNull()), key)
    return top_k_rows(counts, k, [F.desc("n_flights"), key])


def top_carrier_share(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` largest carriers with their cumulative count and share of all flights."""
    running_total = F.sum("n_flights").over(Window.orderBy("position"))
    total_flights = flights.agg(F.count("*")).scalar()
    return (
        top_k_by_flight_count(flights, "unique_carrier", k)
        .withColumn("running_flights", running_total)
        .withColumn("running_share", F.col("running_flights") / total_flights)
    )


def airport_volume_stats(flights: DataFrame) -> DataFrame:
    """Compute the mean and median flight count per origin and per destination.

    The gap between mean and median shows how skewed traffic is toward hubs.
    """
    counts = count_by_dimension(flights, AIRPORT_ROLES).withColumnRenamed(
        "dimension", "side"
    )
    return describe_measure(
        ensure_groups(counts, "side", AIRPORT_ROLES), "n_flights", ["side"]
    ).select(
        "side",
        F.col("n_values").alias("n_airports"),
        F.col("mean").alias("mean_flights"),
        F.col("median").alias("median_flights"),
    )


def airport_scorecard(flights: DataFrame) -> DataFrame:
    """Compute each airport's flight count, mean delay and late rate as origin and destination."""
    projections = {
        side: {
            "airport": F.col(side),
            "delay": F.col(delay_col),
            "late": has_status(status),
        }
        for side, delay_col, status in (
            ("origin", "dep_delay_new", "left_late"),
            ("dest", "arr_delay_new", "arrived_late"),
        )
    }

    def build_aggregates(
        side: str, count_alias: str, mean_alias: str, rate_alias: str
    ) -> list:
        matches_side = F.col("side") == side
        return [
            F.count_if(matches_side).alias(count_alias),
            F.avg(F.when(matches_side, F.col("delay"))).alias(mean_alias),
            F.try_divide(
                F.count_if(matches_side & F.col("late")), F.count_if(matches_side)
            ).alias(rate_alias),
        ]

    return (
        stack_variants(flights, "side", projections)
        .groupBy("airport")
        .agg(
            *build_aggregates(
                "origin", "n_departures", "mean_dep_delay_new", "left_late_rate"
            ),
            *build_aggregates(
                "dest", "n_arrivals", "mean_arr_delay_new", "arrived_late_rate"
            ),
        )
    )


def traffic_by_fold(
    flights: DataFrame, k: int = FOLD_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Total the flights and miles for each ``build_fold_sets`` split and overall, in one scan."""
    miles = F.sum("distance").alias("miles")
    per_fold = (
        assign_folds(flights, k, seed)
        .groupBy("fold")
        .agg(F.count("*").alias("n"), miles)
    )

    def build_fold_aggregates(fold: int) -> dict:
        split_conditions = {
            ("n_rows", "total_miles"): F.lit(True),
            ("n_held_out", "held_out_miles"): F.col("fold") == fold,
            ("n_training", "training_miles"): F.col("fold") != fold,
        }
        return {
            alias: F.coalesce(F.sum(F.when(condition, F.col(source_col))), F.lit(0))
            for aliases, condition in split_conditions.items()
            for alias, source_col in zip(aliases, ("n", "miles"))
        }

    return stack_aggregates(
        per_fold,
        "fold",
        {f"fold{n}": build_fold_aggregates(n) for n in range(1, k + 1)},
    )
