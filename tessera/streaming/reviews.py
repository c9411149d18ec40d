"""Review streams: replay stored reviews, running sentiment per app, and its archive.

    typed reviews (Parquet files) --replay--> review topic --sentiment--> sentiment topic
                                                                   --archive--> Parquet history
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.messages import decode_json, encode_json
from tessera.plans.apps import (
    REVIEW_COLUMNS,
    SENTIMENT_COLUMNS,
    clean_apps,
    clean_reviews,
    join_catalog,
    latest_versions,
    sentiment_counts,
)
from tessera.session import materialize, work_path
from tessera.sources.files import read_table
from tessera.streaming.runner import AVAILABLE_NOW, for_each_batch, parquet_sink, run
from tessera.streaming.topics import FolderTopic

REVIEW_SCHEMA = (
    "application_name string, translated_review string, sentiment_rank bigint, "
    "sentiment_polarity float, sentiment_subjectivity float"
)
SENTIMENT_SCHEMA = (
    "application_name string, num_of_positive_sentiments bigint, num_of_neutral_sentiments bigint, "
    "num_of_negative_sentiments bigint, avg_sentiment_polarity double, avg_sentiment_subjectivity double, "
    "category string, rating string, reviews float, size string, num_of_installs double, price double, "
    "age_limit bigint, genres string, version string"
)


def replay_reviews(
    spark: SparkSession,
    reviews_path: str,
    topic: FolderTopic,
    checkpoint: str,
    files_per_trigger: int = 1,
    every: str | None = AVAILABLE_NOW,
):
    """Publish stored typed reviews to the review topic, ``files_per_trigger`` files at a time.

    Each row becomes one JSON message (null fields left out). The file sink's commit log
    and the checkpoint make a restart publish every row exactly once.
    """
    reviews = spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(reviews_path)
    return run(topic.sink(encode_json(reviews, REVIEW_COLUMNS), checkpoint), every)


def sentiment_updates(spark: SparkSession, review_topic: FolderTopic, files_per_trigger: int | None = None) -> DataFrame:
    """Running per-app sentiment counts over the review topic (a stateful aggregation)."""
    reviews = decode_json(review_topic.stream(spark, files_per_trigger), REVIEW_SCHEMA)
    return sentiment_counts(reviews)


def sentiment_stream(
    spark: SparkSession,
    review_topic: FolderTopic,
    apps: DataFrame,
    sentiment_topic: FolderTopic,
    checkpoint: str,
    every: str | None = AVAILABLE_NOW,
    files_per_trigger: int | None = None,
):
    """Emit each trigger's updated apps, joined to the catalog, to the sentiment topic.

    Update mode sends only the apps a trigger touched. The catalog join and the write
    run per micro-batch; each batch writes its own folder, so a replay is idempotent.
    State lives in the checkpoint, so a restart resumes the running counts.
    """

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        sentiment_topic.write_batch(encode_json(join_catalog(updated, apps), SENTIMENT_COLUMNS), batch_id)

    updates = sentiment_updates(spark, review_topic, files_per_trigger)
    return run(for_each_batch(updates, write_batch, checkpoint, "update"), every)


def archive_sentiment(
    spark: SparkSession,
    sentiment_topic: FolderTopic,
    archive_path: str,
    checkpoint: str,
    every: str | None = "1 minute",
):
    """Append every sentiment update to a Parquet archive; history is never rewritten."""
    updates = decode_json(sentiment_topic.stream(spark), SENTIMENT_SCHEMA)
    return run(parquet_sink(updates, archive_path, checkpoint), every)


# ---------------------------------------------------------------- jobs over a data folder


def files_for_all_cores(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def _replayed(spark: SparkSession, data_dir: str, root: str, rows_per_file: int, files_per_trigger: int) -> FolderTopic:
    reviews = clean_reviews(read_table(spark, data_dir, "reviews_raw"))
    reviews.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{root}/reviews")
    topic = FolderTopic(f"{root}/review-topic")
    replay_reviews(spark, f"{root}/reviews", topic, f"{root}/_checkpoints/replay", files_per_trigger)
    return topic


def replay_reviews_job(spark: SparkSession, data_dir: str, out: str | None = None,
                       rows_per_file: int = 50_000, files_per_trigger: int | None = None) -> DataFrame:
    """Store the typed reviews, replay them to the review topic and return its messages.

    ``rows_per_file`` x ``files_per_trigger`` bounds the rows published per trigger. The
    default is two files for each core, so a trigger keeps the whole cluster busy.
    """
    root = out or work_path(spark, "review-replay")
    return _replayed(spark, data_dir, root, rows_per_file, files_per_trigger or files_for_all_cores(spark)).read(spark)


def sentiment_topic_job(spark: SparkSession, data_dir: str, out: str | None = None,
                        rows_per_file: int = 50_000, files_per_trigger: int | None = None) -> tuple[str, FolderTopic]:
    """Replay the reviews and run the sentiment stream; returns the work folder and topic."""
    root, files_per_trigger = out or work_path(spark, "review-sentiment"), files_per_trigger or files_for_all_cores(spark)
    review_topic = _replayed(spark, data_dir, root, rows_per_file, files_per_trigger)
    apps = materialize(clean_apps(read_table(spark, data_dir, "apps_raw")), "apps")
    sentiment_topic = FolderTopic(f"{root}/sentiment-topic")
    sentiment_stream(spark, review_topic, apps, sentiment_topic, f"{root}/_checkpoints/sentiment",
                     files_per_trigger=files_per_trigger)
    return root, sentiment_topic


def archive_sentiment_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          rows_per_file: int = 50_000, files_per_trigger: int | None = None) -> DataFrame:
    """Run replay, sentiment and archive streams; return each app's latest archived version."""
    root, sentiment_topic = sentiment_topic_job(spark, data_dir, out, rows_per_file, files_per_trigger)
    archive_sentiment(spark, sentiment_topic, f"{root}/archive", f"{root}/_checkpoints/archive", every=AVAILABLE_NOW)
    return latest_versions(spark.read.parquet(f"{root}/archive"))


def sentiment_by_app_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run replay and sentiment streams; return each app's latest version on the sentiment topic."""
    _, topic = sentiment_topic_job(spark, data_dir, out)
    return latest_versions(decode_json(topic.read(spark), SENTIMENT_SCHEMA))
