"""Live reports on movie listings. Input listings are not deduplicated.

A genre is a single string, such as ``'Action; Drama'``, and is matched in full. Source catalogues
pad it with trailing spaces, which are ignored; case, leading spaces and tag order matter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnan,
    lit,
    posexplode,
    rtrim,
    sort_array,
    split,
    struct,
    to_date,
    trim,
    when,
    xxhash64,
)

from tallybrook.functions.numbers import finite_double, is_finite, ratio
from tallybrook.operators.aggregates import count_rows, sum_by
from tallybrook.operators.filters import where_at_least, where_equal
from tallybrook.operators.ranking import top_k, top_k_distinct, top_k_distinct_per_day
from tallybrook.streaming.history import DailyHistory
from tallybrook.streaming.reports import (
    AppendReport,
    TopKReport,
    FirstKReport,
    OverwriteReport,
    UpsertReport,
)

LEADERBOARD_SIZE = 10


def listed(movies: DataFrame) -> DataFrame:
    """Return the source listings without the ``landed_at`` ingestion timestamp."""
    return movies.drop("landed_at")


def filter_by_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Return the movies whose full genre string equals ``genre``."""
    genre = genre.rstrip(" ")
    # The prefix filter is redundant but, unlike the rtrim comparison, is pushed down to the scan.
    return movies.filter(col("genre").startswith(genre) & (rtrim("genre") == genre))


def of_year(movies: DataFrame, year: int = 2020) -> DataFrame:
    """Return the movies from ``year``."""
    return where_equal(listed(movies), year=year)


def like(movies: DataFrame, pattern: str = "A%") -> DataFrame:
    """Return the movies whose name matches a case-sensitive SQL ``LIKE`` pattern."""
    return listed(movies).filter(col("name").like(pattern))


def matching(
    movies: DataFrame, pattern: str = "The%", genre: str = "Action"
) -> DataFrame:
    """Return the movies in ``genre`` whose name matches ``pattern``."""
    return filter_by_genre(movies, genre).filter(col("name").like(pattern))


def first_landed(movies: DataFrame, k: int = 1) -> DataFrame:
    """Return the first ``k`` movies by ingestion time."""
    return listed(top_k(movies, ["landed_at"], k))


def lowest_rated(movies: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` lowest-rated movies. Nulls sort first, so unrated movies count as lowest."""
    return top_k(movies, [asc_nulls_first("rating")], k)


def ratings(movies: DataFrame) -> DataFrame:
    """Select each listing's name and rating."""
    return movies.select("name", "rating")


def highest_rated(movies: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` distinct (name, rating) pairs by rating, breaking ties by name."""
    return top_k_distinct(ratings(movies), "rating", [asc_nulls_last("name")], k)


def genre_count(movies: DataFrame, genre: str = "Drama") -> DataFrame:
    """Count the movies in ``genre``."""
    return count_rows(filter_by_genre(movies, genre), "nbr_drama_movies")


def rating_year_ratio(
    movies: DataFrame, year: int = 2020, genre: str = "Action", min_rating: float = 8.0
) -> DataFrame:
    """Compute ``sum(rating) / sum(year)`` for the given year, genre and minimum rating."""
    filtered = where_at_least(
        filter_by_genre(of_year(movies, year), genre), "rating", min_rating
    )
    return filtered.agg(ratio(F.sum("rating"), F.sum("year")).alias("sum_rating_year"))


def rating_sum(
    movies: DataFrame, year: int = 2019, genre: str = "Action; Drama; Sci-Fi"
) -> DataFrame:
    """Sum the movie ratings for the given year and genre."""
    return sum_by(
        filter_by_genre(of_year(movies, year), genre), [], sum_rating="rating"
    )


LIVE_REPORTS = {
    "all": AppendReport(listed),
    "of_year": AppendReport(of_year),
    "like": AppendReport(like),
    "first_match": FirstKReport(matching, pick=first_landed),
    "lowest_rated": TopKReport(listed, pick=lowest_rated),
    "highest_rated": TopKReport(ratings, pick=highest_rated),
    "genre_count": OverwriteReport(genre_count),
    "rating_year_ratio": OverwriteReport(rating_year_ratio),
    "rating_sum": OverwriteReport(rating_sum),
}


def dated_ratings(movies: DataFrame) -> DataFrame:
    """Select each listing's name and rating, with its ingestion date as ``day``."""
    return movies.select(to_date("landed_at").alias("day"), "name", "rating")


def best_of_each_day(dated: DataFrame) -> DataFrame:
    """Return each day's top rows of :func:`dated_ratings`, the only leaderboard candidates."""
    return top_k_distinct_per_day(
        dated, "rating", [asc_nulls_last("name")], LEADERBOARD_SIZE
    )


def leaderboards(best: DataFrame) -> DataFrame:
    """Build the ranked cumulative leaderboard for each day from :func:`best_of_each_day`.

    The cumulative window has one row per day, regardless of the number of movies.
    """
    name, rating = col("name"), col("rating")
    # Sorting this struct ascending puts NaN first, then ratings in descending order, then nulls.
    entry = struct(
        rating.isNull(), ~isnan(rating), -rating, name.isNull(), name, rating
    )
    is_new = col("day") == F.min("day").over(Window.partitionBy(name, rating))
    cumulative_entries = flatten(collect_list("entries").over(Window.orderBy("day")))
    return (
        best.select("day", when(is_new, entry).alias("entry"))
        .groupBy("day")
        .agg(collect_list("entry").alias("entries"))
        .select(
            "day",
            F.slice(sort_array(cumulative_entries), 1, LEADERBOARD_SIZE).alias("board"),
        )
        .select("day", posexplode("board"))
        .select("day", (col("pos") + 1).alias("position"), "col.name", "col.rating")
    )


def titles_per_genre(movies: DataFrame, precision: int = 12) -> DataFrame:
    """Return the listing count and approximate distinct name count per genre.

    Each estimate uses one HyperLogLog sketch of at most 2 ** ``precision`` bytes, far fewer
    for a rare genre. Its relative standard deviation is 1.04 / sqrt(2 ** ``precision``).
    """
    # Hash the names first because the sketch ignores empty strings.
    name_hash = when(col("name").isNotNull(), xxhash64("name"))
    sketches = movies.groupBy(rtrim("genre").alias("genre")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(name_hash, precision).alias("sketch"),
    )
    # Union the sketch with itself: only a merged sketch's estimate is independent of input order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.select("genre", "row_count", estimate.alias("distinct_names"))


def latest_listings(movies: DataFrame) -> DataFrame:
    """Return the most recently ingested listing and the ``listings`` count for each ``id``.

    Ties go to the greatest values in the remaining columns, compared in order from ``row_id``.
    """
    value_cols = listed(movies).drop("id").columns
    latest = F.max(struct("landed_at", *value_cols)).alias("latest")
    movies_with_id = movies.filter(col("id").isNotNull())
    catalogue = movies_with_id.groupBy("id").agg(latest, count("*").alias("listings"))
    return listed(catalogue.select("id", "latest.*", "listings"))


def tag_scorecard(movies: DataFrame, min_rating: float = 8.0) -> DataFrame:
    """Compute listing count, rated count, rating sum and highly rated share per tag and year.

    Tags are the trimmed parts of the genre. A listing counts once under each of its tags, or under
    the null tag if it has none. Non-finite years and ratings are treated as null.
    """
    tags = split(trim("genre"), " *; *")
    rating = finite_double(col("rating"))
    tagged = movies.select(
        explode_outer(array_distinct(array_remove(tags, ""))).alias("tag"),
        when(is_finite(col("year")), col("year")).alias("year"),
        rating.alias("rating"),
    )
    tag_stats = tagged.groupBy("tag", "year").agg(
        count("*").alias("row_count"),
        count("rating").alias("rated"),
        F.sum("rating").alias("sum_rating"),
        count_if(col("rating") >= lit(min_rating).cast("float")).alias("highly_rated"),
    )
    return tag_stats.withColumn(
        "percentage", ratio(col("highly_rated"), col("row_count"), 100)
    )


LEADERBOARD_HISTORY = DailyHistory(
    dated_ratings,
    subtotals=best_of_each_day,
    combine=best_of_each_day,
    entries=leaderboards,
    keys=["position"],
)
TITLES_PER_GENRE = UpsertReport(titles_per_genre, ["genre"])
CATALOGUE = UpsertReport(latest_listings, ["id"], large_state=True)
TAG_SCORECARD = OverwriteReport(tag_scorecard)
