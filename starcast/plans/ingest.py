"""Jobs that ingest and validate raw feed lines and read the pipeline's input files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from starcast.functions.business import checkin_total, price_text
from starcast.operators.features import FeatureTables
from starcast.operators.keyed import stack
from starcast.operators.ratings import compute_mean_ratings
from starcast.schema import PAIR_KEY, SCHEMAS, VOTE_COLUMNS
from starcast.session import map_concurrently
from starcast.sources import input_files
from starcast.sources.csv_feeds import PAIRS, RATINGS, CsvFeed
from starcast.sources.ingest import Delivery, Feed, LandingZone, filter_lines_by_feed
from starcast.sources.input_files import USUAL_LAYOUT, Layout
from starcast.sources.json_feeds import (
    ACTIVITY_FEEDS,
    BUSINESSES,
    CHECKINS,
    JSON_FEEDS,
    PHOTOS,
    REVIEWS,
    TIPS,
    USERS,
    JsonFeed,
)
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_metadata, read_table, table_path
from starcast.sources.text_output import replacing
from starcast.storage import (
    materialize,
    new_shared_path,
    new_scratch_path,
    scratch_scope,
)


def load_delivery(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], output: str | None = None
) -> Delivery:
    """Load the raw lines of ``feeds`` (all CSV or all JSON) into a landing zone at ``output``."""
    source_table = "csv_lines" if isinstance(feeds[0], CsvFeed) else "json_lines"
    lines = filter_lines_by_feed(read_table(spark, data_dir, source_table), feeds)
    return LandingZone(spark, output or new_shared_path(spark, "landing")).load(
        lines, feeds
    )


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating CSV files and return the status of each non-header line."""
    return _get_line_statuses(
        load_delivery(spark, data_dir, [RATINGS], output), RATINGS
    )


def ingest_pairs_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files of labelled or unlabelled pairs and return the status of each line."""
    return _get_line_statuses(load_delivery(spark, data_dir, [PAIRS], output), PAIRS)


def ingest_users_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest user records and return the numeric fields and sign-up date of the accepted ones."""
    users = load_delivery(spark, data_dir, [USERS], output).accepted(USERS)
    return users.select("seq", "user_id", *USERS.required)


def ingest_businesses_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest business records and return the accepted ones without applying defaults."""
    businesses = load_delivery(spark, data_dir, [BUSINESSES], output).accepted(
        BUSINESSES
    )
    return businesses.select(
        "seq",
        "business_id",
        *BUSINESSES.required,
        "latitude",
        "longitude",
        F.expr("array_size(map_keys(attributes)) AS n_attributes"),
        price_text(F.col("attributes")).alias("price_text"),
    )


def ingest_activity_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest reviews, check-ins, tips and photos and union them into one events DataFrame."""
    delivery = load_delivery(spark, data_dir, ACTIVITY_FEEDS, output)

    def select_events(feed: Feed, *columns) -> DataFrame:
        feed_col = F.lit(feed.name).alias("feed")
        return delivery.accepted(feed).select("seq", feed_col, "business_id", *columns)

    return stack(
        [
            select_events(
                REVIEWS, *VOTE_COLUMNS, F.col("review_date").alias("event_date")
            ),
            select_events(
                CHECKINS, checkin_total(F.col("time_slots")).alias("checkin_total")
            ),
            select_events(TIPS, F.col("tip_date").alias("event_date")),
            select_events(PHOTOS),
        ]
    )


def validate_json_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the JSON lines that fail schema validation, for reporting to the supplier.

    Writes the invalid lines with their raw text to ``faults``, and the number of checked and
    invalid lines per feed to ``summary``.
    """
    output = output or new_shared_path(spark, "validation")
    lines = read_table(spark, data_dir, "json_lines")
    results = stack(
        [feed.validate(filter_lines_by_feed(lines, [feed])) for feed in JSON_FEEDS]
    )
    results = materialize(
        results.withColumn("raw_line", F.expr("nvl2(problem, raw_line, NULL)"))
    )
    error_table = StoredTable(spark, f"{output}/faults")
    error_table.replace(results.filter("problem IS NOT NULL"))
    StoredTable(spark, f"{output}/summary").replace(
        results.groupBy("feed").agg(
            F.expr("count(*) AS n_checked"), F.expr("count(problem) AS n_faulty")
        )
    )
    return error_table.read().select("seq", "feed", "problem", "bad_fields")


def ratings_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings to CSV and read them back with the pipeline's input reader."""
    path = input_files.export_table(spark, data_dir, "ratings", new_scratch_path(spark))
    return input_files.read_ratings(spark, path).drop("seq")


def pairs_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pairs to CSV and read them back with the pipeline's input reader."""
    path = input_files.export_table(
        spark, data_dir, "score_pairs", new_scratch_path(spark)
    )
    return input_files.read_pairs(spark, path).drop("seq")


def metadata_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six metadata tables to JSON Lines, read them back and profile the result.

    Returns one row per table and field, with the record count, non-null count and a checksum.
    """
    export_dir = new_scratch_path(spark)
    checksum_exprs = {
        "double": "{}",
        "string": "double(ascii({}))",
        "date": "double(unix_date({}))",
        "map<string,string>": "double(array_size(map_keys({})))",
        "map<string,bigint>": "aggregate(array_compact(map_values({})), 0D, (n, one) -> n + one)",
    }

    def profile_feed(feed: JsonFeed) -> DataFrame:
        path = input_files.export_table(spark, data_dir, feed.table, export_dir)
        records = input_files.read_json_table(spark, path, feed).drop("seq")
        field_exprs = ", ".join(
            f"struct('{name}' AS field, count({name}) AS n_values, "
            f"round(sum({checksum_exprs[dtype].format(name)}), 6) AS total)"
            for name, dtype in records.dtypes
        )
        stats = records.selectExpr(
            "count(*) AS n_records", f"array({field_exprs}) AS fields"
        )
        return stats.selectExpr(
            f"'{feed.table}' AS table_name", "inline(fields)", "n_records"
        )

    return stack(map_concurrently(spark, profile_feed, JSON_FEEDS))


def import_folder(
    spark: SparkSession, data_folder: str, output: str, layout: Layout = USUAL_LAYOUT
) -> DataFrame:
    """Convert a directory of input files to Parquet, replacing the tables at ``output`` together.

    Returns summary statistics per user and business from the new tables, as a sanity check.
    """
    ratings = input_files.read_ratings(
        spark, layout.find(spark, data_folder, "ratings")
    )
    metadata = input_files.read_metadata_files(
        spark, data_folder, layout, every_field=True
    )
    tables = {"ratings": ratings, **vars(metadata)}
    file_names = tuple(f"{name}.parquet" for name in tables)
    with scratch_scope(spark), replacing(spark, output, file_names) as staging_dir:
        map_concurrently(
            spark, lambda name: _write_typed(tables[name], staging_dir, name), tables
        )
    features = FeatureTables.derive(read_metadata(spark, output))

    def summarize(kind: str, df: DataFrame, *columns: str) -> DataFrame:
        rating_stats = compute_mean_ratings(
            read_table(spark, output, "ratings"), f"{kind}_id"
        )
        common_exprs = (
            f"'{kind}' AS node_kind",
            f"{kind}_id AS node_id",
            "coalesce(n_ratings, 0) AS n_ratings",
        )
        return df.join(rating_stats, f"{kind}_id", "left").selectExpr(
            *common_exprs, *columns
        )

    business_cols = (
        "price_range",
        "review_age_days",
        "checkin_total",
        "tip_age_days",
        "photo_count",
    )
    users = summarize("user", features.users, "user_age_days")
    return stack([users, summarize("business", features.businesses, *business_cols)])


def _write_typed(df: DataFrame, output_dir: str, table_name: str) -> None:
    """Renumber ``seq`` in file order, cast to the table's declared schema and write to Parquet."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    df = materialize(df)
    if "seq" in schema.names:
        df = df.orderBy("seq").withColumn("seq", F.monotonically_increasing_id())

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, IntegralType):
            error_message = F.format_string(
                f"{field.name} of {table_name} must be whole, not %s", value
            )
            value = F.when(value % 1 != 0, F.raise_error(error_message)).otherwise(
                value
            )
        return value.cast(field.dataType).alias(field.name)

    df.select(*map(cast_field, schema)).write.parquet(
        table_path(output_dir, table_name)
    )


def _get_line_statuses(delivery: Delivery, feed: CsvFeed) -> DataFrame:
    lines = stack([delivery.accepted(feed), delivery.rejected()])
    return lines.selectExpr(
        "seq", "file_name", "coalesce(problem, 'ok') AS line_status", *PAIR_KEY, "stars"
    )
