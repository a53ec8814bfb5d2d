"""Vehicle reports. String comparisons are exact and records are not deduplicated."""

from pyspark.sql import DataFrame

from tallybrook.operators.aggregates import count_rows, sum_by
from tallybrook.operators.cleaning import drop_missing
from tallybrook.operators.filters import where_below, where_between, where_equal
from tallybrook.operators.ranking import rank_top_rows, ranked_top_k, top_k
from tallybrook.streaming.reports import AppendReport, TopKReport, OverwriteReport


def small_engines(vehicles: DataFrame, below: float = 1.5, n: int = 10) -> DataFrame:
    """Return the first ``n`` vehicles to arrive with an engine size under ``below`` litres."""
    small_engines_df = where_below(vehicles, "engine_size", below)
    return small_engines_df.select("make", "model", "engine_size").limit(n)


def by_fuel(vehicles: DataFrame, fuel: str = "Z", n: int = 10) -> DataFrame:
    """Return the first ``n`` vehicles to arrive that use ``fuel``; 'Z' is premium petrol."""
    return (
        where_equal(vehicles, fuel_type=fuel)
        .select("make", "model", "fuel_type")
        .limit(n)
    )


def emissions_of(vehicles: DataFrame, make: str = "BMW") -> DataFrame:
    """Return the model, fuel type and CO2 emissions of each vehicle of the given make."""
    return where_equal(vehicles, make=make).select(
        "make", "model", "fuel_type", "co2_emission"
    )


def lowest_emission(emissions: DataFrame, k: int) -> DataFrame:
    """Rank vehicles by ascending CO2 emissions, nulls first, and return the first ``k``."""
    return ranked_top_k(emissions, ["co2_emission"], k)


def city_frequency(vehicles: DataFrame, below: float = 7.0, k: int = 10) -> DataFrame:
    """Return counts for the ``k`` least frequent city consumption values under ``below``."""
    return _rarest_values(vehicles, "fuel_con_city", below, k)


def highway_frequency(
    vehicles: DataFrame, below: float = 7.0, k: int = 10
) -> DataFrame:
    """Return counts for the ``k`` least frequent highway consumption values under ``below``."""
    return _rarest_values(vehicles, "fuel_con_hwy", below, k)


def cylinder_count(vehicles: DataFrame, cylinders: int = 4) -> DataFrame:
    """Count vehicles with the given number of cylinders. The result is empty if none match."""
    return where_equal(vehicles, cylinders=cylinders).groupBy("cylinders").count()


def engine_range_count(
    vehicles: DataFrame, low: float = 50.0, high: float = 100.0
) -> DataFrame:
    """Count vehicles by engine size within an inclusive range.

    The default range is implausible in litres; it detects legacy records in cubic inches.
    """
    return (
        where_between(vehicles, "engine_size", low, high).groupBy("engine_size").count()
    )


def filter_complete_rows(vehicles: DataFrame) -> DataFrame:
    """Drop ``landed_at`` and return the records with no null or NaN values."""
    return drop_missing(vehicles.drop("landed_at"))


def make_class_totals(vehicles: DataFrame) -> DataFrame:
    """Sum cylinders and engine size by make and class, using only complete records."""
    group_keys = ["make", "vehicle_class"]
    return sum_by(
        filter_complete_rows(vehicles),
        group_keys,
        cylinders="cylinders",
        engine_size_l="engine_size",
    )


def _rarest_values(
    vehicles: DataFrame, column_name: str, below: float, k: int
) -> DataFrame:
    return top_k(
        where_below(vehicles, column_name, below).groupBy(column_name).count(),
        ["count"],
        k,
    )


def _rank_by_count(counts: DataFrame) -> DataFrame:
    return rank_top_rows(counts, ["count"])


LIVE_REPORTS = {
    "total": OverwriteReport(count_rows),
    "small_engines": AppendReport(small_engines),
    "by_fuel": AppendReport(by_fuel),
    "lowest_emission": TopKReport(emissions_of, pick=lowest_emission, k=10),
    "city_frequency": OverwriteReport(city_frequency, finish=_rank_by_count),
    "highway_frequency": OverwriteReport(highway_frequency, finish=_rank_by_count),
    "cylinder_count": OverwriteReport(cylinder_count),
    "engine_range_count": OverwriteReport(engine_range_count),
}
