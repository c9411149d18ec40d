import pytest

from tessera.plans import apps, apps_sql
from tessera.streaming import reviews as review_streams
from tests.support import assert_matches_sql, rows_of

APPS_RAW = "App string, Category string, Rating string, Reviews string, Size string, Installs string, Price string, Content_Rating string, Genres string, Current_Ver string"
REVIEWS_RAW = "App string, Translated_Review string, Sentiment string, Sentiment_Polarity string, Sentiment_Subjectivity string"


def test_clean_apps_edge_rows(spark):
    # Made-up catalog rows for the test: currency, 'M' suffixes, unknown ratings, repeats.
    raw = spark.createDataFrame(
        [
            ("A", "TOOLS", "4.3", "3.0M", "19M", "10,000+", "$4.99", "Teen", "Tools", "1.0"),
            ("B", "GAME", "NaN", None, "512k", "Free", "0", "Mature 17+", "Game", "2"),
            ("C", "1.9", "x", "12", "1M", "5+", "0", "Unrated", "g", "v"),
            ("D", "X", "5", " 7 ", "1M", "1+", "1.5", None, "g", "v"),
            ("E", "X", "5", "7", "1M", "1+", "1.5", "Everyone", "g", "v"),
            ("E", "X", "5", "7", "1M", "1+", "1.5", "Everyone", "g", "v"),
        ],
        APPS_RAW,
    )
    rows = {r.application_name: r for r in apps.clean_apps(raw).collect()}
    assert set(rows) == {"A", "B", "E"}
    assert (rows["A"].reviews, rows["A"].num_of_installs, rows["A"].price, rows["A"].age_limit) == (-1.0, 10000.0, None, 12)
    assert (rows["B"].reviews, rows["B"].num_of_installs, rows["B"].age_limit) == (-1.0, None, 17)
    assert apps.clean_apps(raw).where("application_name = 'E'").count() == 2  # repeats stay
    stripped = {r.application_name: r.price for r in apps.clean_apps(raw, strip_currency=True).collect()}
    assert stripped["A"] == 4.99


def test_clean_reviews_labels(spark):
    raw = spark.createDataFrame(
        [("A", " Great ", "Positive", "0.5", "0.1"), ("A", "nan", "nan", "nan", "nan"), ("A", "x", "positive", "0", "0"),
         ("B", "meh", "Neutral", "abc", "5.5e-05"), ("C", "bad", "Negative", "-1", "1"), ("D", None, None, None, None)],
        REVIEWS_RAW,
    )
    rows = [(r.application_name, r.translated_review, r.sentiment_rank, r.sentiment_polarity) for r in apps.clean_reviews(raw).collect()]
    assert sorted(rows, key=str) == sorted([("A", " Great ", 1, 0.5), ("B", "meh", 0, None), ("C", "bad", -1, -1.0)], key=str)


def test_sentiment_joins_repeated_catalog_rows(spark):
    reviews = spark.createDataFrame(
        [("A", "r", 1, 0.5, 0.5), ("A", "r", -1, None, 0.1), ("Z", "r", 0, 0.0, 0.0)],
        "application_name string, translated_review string, sentiment_rank bigint, sentiment_polarity float, sentiment_subjectivity float",
    )
    catalog = apps.clean_apps(spark.createDataFrame([("A", "c", "4", "1", "1M", "1+", "0", "Teen", "g", "v")] * 2, APPS_RAW))
    out = apps.sentiment_by_app(reviews, catalog).collect()
    assert len(out) == 2  # a catalog row repeated twice yields two rows; Z has no catalog row
    r = out[0]
    assert (r.num_of_positive_sentiments, r.num_of_neutral_sentiments, r.num_of_negative_sentiments) == (1, 0, 1)
    assert r.avg_sentiment_polarity == 0.5 and round(r.avg_sentiment_subjectivity, 6) == 0.3


def test_latest_versions_keeps_largest_total(spark):
    cols = apps.SENTIMENT_COLUMNS
    base = dict(category="c", rating="4", reviews=1.0, size="1M", num_of_installs=1.0, price=0.0, age_limit=0, genres="g", version="v")
    history = [
        dict(application_name="A", num_of_positive_sentiments=1, num_of_neutral_sentiments=0, num_of_negative_sentiments=0,
             avg_sentiment_polarity=0.1, avg_sentiment_subjectivity=0.1, **base),
        dict(application_name="A", num_of_positive_sentiments=1, num_of_neutral_sentiments=2, num_of_negative_sentiments=0,
             avg_sentiment_polarity=0.2, avg_sentiment_subjectivity=0.2, **base),
    ]
    df = spark.createDataFrame([tuple(h[c] for c in cols) for h in history], review_streams.SENTIMENT_SCHEMA)
    out = apps.latest_versions(df).collect()
    assert [(r.num_of_neutral_sentiments, r.avg_sentiment_polarity) for r in out] == [(2, 0.2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["clean_apps", "clean_reviews", "sentiment_by_app"])
def test_app_jobs_match_reference_sql(spark, tables_root, folder, name):
    path = f"{tables_root}/{folder}"
    assert_matches_sql(getattr(apps, f"{name}_job")(spark, path), getattr(apps_sql, name.upper() + "_SQL"), path)


def test_replay_is_bounded_and_exactly_once_after_restart(spark, tables_root, scratch):
    path = f"{tables_root}/odd"
    typed = apps.clean_reviews_job(spark, path, out=f"{scratch}/typed")
    messages = review_streams.replay_reviews_job(spark, path, out=f"{scratch}/replay", rows_per_file=40)
    assert messages.count() == typed.count()
    # a second run over the same checkpoint finds nothing new and publishes nothing twice
    from tessera.streaming.topics import FolderTopic

    topic = FolderTopic(f"{scratch}/replay/review-topic")
    review_streams.replay_reviews(spark, f"{scratch}/replay/reviews", topic, f"{scratch}/replay/_checkpoints/replay")
    assert topic.read(spark).count() == typed.count()
    files = [f for f in __import__("os").listdir(f"{scratch}/replay/reviews") if f.endswith(".parquet")]
    assert len(files) > 1  # several files, so several bounded triggers


def test_replayed_messages_round_trip(spark, tables_root, scratch):
    from tessera.functions.messages import decode_json

    path = f"{tables_root}/odd"
    typed = apps.clean_reviews(spark.read.parquet(f"{path}/reviews_raw.parquet"))
    messages = review_streams.replay_reviews_job(spark, path, out=f"{scratch}/rt", rows_per_file=100)
    back = decode_json(messages, review_streams.REVIEW_SCHEMA)
    assert rows_of(back.collect()) == rows_of(typed.collect())


def test_sentiment_stream_and_archive_equal_batch(spark, tables_root, scratch):
    path = f"{tables_root}/odd"
    batch = rows_of(apps.sentiment_by_app_job(spark, path).collect())
    archived = review_streams.archive_sentiment_job(spark, path, out=f"{scratch}/arch", rows_per_file=60)
    assert rows_of(archived.collect()) == batch
    history = spark.read.parquet(f"{scratch}/arch/archive")
    assert history.count() > len(batch)  # several versions per app were kept


def test_sentiment_stream_resumes_with_state(spark, tables_root, scratch):
    """Stop after part of the reviews, publish the rest, restart: counts continue from the saved state."""
    from tessera.functions.messages import encode_json
    from tessera.sources.files import read_table
    from tessera.streaming.topics import FolderTopic

    path = f"{tables_root}/odd"
    typed = apps.clean_reviews(read_table(spark, path, "reviews_raw"))
    catalog = apps.clean_apps(read_table(spark, path, "apps_raw"))
    first, second = typed.randomSplit([0.5, 0.5], seed=11)
    review_topic, sentiment_topic = FolderTopic(f"{scratch}/reviews"), FolderTopic(f"{scratch}/sentiment")
    review_topic.publish(encode_json(first, apps.REVIEW_COLUMNS))
    review_streams.sentiment_stream(spark, review_topic, catalog, sentiment_topic, f"{scratch}/ckpt")
    review_topic.publish(encode_json(second, apps.REVIEW_COLUMNS))
    review_streams.sentiment_stream(spark, review_topic, catalog, sentiment_topic, f"{scratch}/ckpt")
    from tessera.functions.messages import decode_json

    history = decode_json(sentiment_topic.read(spark), review_streams.SENTIMENT_SCHEMA)
    assert rows_of(apps.latest_versions(history).collect()) == rows_of(apps.sentiment_by_app(typed, catalog).collect())
