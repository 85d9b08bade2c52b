"""Structured Streaming jobs. Each run resumes from the checkpoint in its output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from lintel.boosting.model import Model
from lintel.operators.columns import assign, nan_to_null_expr
from lintel.operators.preparation import Preparation
from lintel.plans.homes import (
    CLASS,
    FEED_VERSION_COLUMNS,
    KEY,
    PRICE,
    Homes,
    remove_outliers,
)
from lintel.plans.models import Setup, fit_final, predict_home_prices
from lintel.sources.live import KeyedTable, LiveTable
from lintel.sources.parquet import table_exists, read_table_stream
from lintel.storage import Folder
from lintel.streaming.deliveries import DeliveryLoader
from lintel.streaming.monitors import (
    get_missing_counts_table,
    build_missing_counts_writer,
    build_ranking_writer,
)
from lintel.streaming.runner import run_available_now
from lintel.streaming.scoring import build_feature_writer, build_score_writer


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest CSV files and return the accepted and rejected line counts per file."""
    tables = Homes(spark, data_dir)
    loader = DeliveryLoader(
        tables.output("stream_ingest_csv", out_dir) / "delivered",
        tables.rules.types,
        KEY,
        PRICE,
    )
    if table_exists(tables.folder, "home_csv_lines"):
        run_available_now(
            spark, loader.writer(read_table_stream(tables.folder, "home_csv_lines"))
        )
    else:
        run_available_now(spark, loader.file_writer(tables.folder.child("deliveries")))
    return loader.tallies()


def stream_prepare_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform each incoming version of a home into a feature row using the saved recipe."""
    tables = Homes(spark, data_dir)
    out = tables.output("stream_prepare_feed", out_dir) / "feed_features"
    feed = read_table_stream(tables.folder, "home_feed")
    run_available_now(
        spark,
        build_feature_writer(
            feed, _load_or_fit_preparation(tables, out), "feed_id", [KEY], out
        ),
    )
    return out.read_table("features")


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    setup: Setup = Setup(),
) -> DataFrame:
    """Score the feed and upsert the predicted price of each home's latest version."""
    tables = Homes(spark, data_dir, power=setup.power)
    out = tables.output("stream_score_feed", out_dir) / "feed_prices"
    preparation = _load_or_fit_preparation(tables, out)
    if not Model.is_saved(out):
        fit_final(tables, preparation, setup.settings).save(out)
    model = Model.load(out)

    def score(df: DataFrame) -> DataFrame:
        return predict_home_prices(
            df, preparation, model, keep=[KEY, *FEED_VERSION_COLUMNS]
        )

    price_table = KeyedTable(out, keys=[KEY], version=FEED_VERSION_COLUMNS)
    run_available_now(
        spark,
        build_score_writer(
            read_table_stream(tables.folder, "home_feed"), score, price_table
        ),
    )
    return price_table.read().select(KEY, "feed_id", PRICE)


def stream_daily_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each feature's daily missing rate to detect when a source stops populating it."""
    tables = Homes(spark, data_dir)
    out = tables.output("stream_daily_missing", out_dir) / "daily_missing"
    feed = read_table_stream(tables.folder, "home_feed")
    features = feed.drop(KEY, "sent_at", *FEED_VERSION_COLUMNS).columns
    presence_flags = {
        name: f"nvl2({nan_to_null_expr(feed.schema[name])}, true, NULL)"
        for name in features
    }
    deduplicated_df = (
        assign(feed, presence_flags)
        .filter("changed_at IS NOT NULL")
        .dropDuplicates(["feed_id"])
    )
    dated_df = deduplicated_df.withColumn("change_day", to_date("changed_at"))
    run_available_now(
        spark, build_missing_counts_writer(dated_df, features, "change_day", out)
    )
    missing_counts = (
        get_missing_counts_table(out, "change_day").read().filter("n_missing > 0")
    )
    return missing_counts.withColumnRenamed("n_rows", "n_versions")


def stream_class_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each dwelling class's mean price and rank code as sales arrive."""
    tables = Homes(spark, data_dir)
    ranking_table = LiveTable(
        tables.output("stream_class_ranking", out_dir) / "class_codes"
    )
    sales = remove_outliers(read_table_stream(tables.folder, "homes_train"))
    run_available_now(spark, build_ranking_writer(sales, CLASS, PRICE, ranking_table))
    return ranking_table.read().selectExpr(
        CLASS, "n_rows AS n_homes", "mean_target AS mean_price", "rank AS class_code"
    )


def _load_or_fit_preparation(tables: Homes, out: Folder) -> Preparation:
    """Load the stream's saved recipe. It is fitted once, on the first run, from sold homes only."""
    if not Preparation.is_saved(out):
        Preparation.learn(tables.kept, tables.recipe).save(out)
    return Preparation.load(out)
