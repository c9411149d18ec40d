"""App catalog and reviews: cleaning and sentiment per app.

The catalog and reviews arrive as text. Cleaning types them leniently (bad numbers
become null, never an error) and recodes labels through small fixed mappings written
as native CASE expressions, so no join is needed for them. Sentiment per app is an
aggregation with partial aggregation (a very popular app costs one record per map
task) followed by a join to the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.casts import digits_to_number, lenient_number
from tessera.session import work_path
from tessera.sources.files import overwrite_parquet, read_table

# Content rating -> minimum age, for the ratings the catalog recognises.
AGE_LIMITS = {"Adults only 18+": 18, "Mature 17+": 17, "Teen": 12, "Everyone 10+": 10, "Everyone": 0}
# Sentiment label -> rank, for the labels reviews recognise.
SENTIMENT_RANKS = {"Positive": 1, "Neutral": 0, "Negative": -1}

APP_COLUMNS = [
    "application_name",
    "category",
    "rating",
    "reviews",
    "size",
    "num_of_installs",
    "price",
    "age_limit",
    "genres",
    "version",
]
REVIEW_COLUMNS = [
    "application_name",
    "translated_review",
    "sentiment_rank",
    "sentiment_polarity",
    "sentiment_subjectivity",
]
SENTIMENT_COLUMNS = [
    "application_name",
    "num_of_positive_sentiments",
    "num_of_neutral_sentiments",
    "num_of_negative_sentiments",
    "avg_sentiment_polarity",
    "avg_sentiment_subjectivity",
] + APP_COLUMNS[1:]


def recode(c: str | Column, mapping: dict[str, int], type_name: str = "bigint") -> Column:
    """Exact-match recoding of a label; unknown labels and null give null."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for label, code in mapping.items():
        out = F.when(col == label, F.lit(code)) if out is None else out.when(col == label, F.lit(code))
    return out.cast(type_name)


def clean_apps(raw: DataFrame, strip_currency: bool = False) -> DataFrame:
    """Typed catalog rows with an age limit; rows with an unknown or null rating drop.

    ``reviews`` and ``price`` are read as numbers the way a lenient cast does (null
    reviews become -1); installs keep only their digits. With ``strip_currency`` a
    leading '$' is removed from prices before reading them.
    """
    price = F.regexp_replace("Price", r"^\s*\$", "") if strip_currency else F.col("Price")
    typed = raw.select(
        F.col("App").alias("application_name"),
        F.col("Category").alias("category"),
        F.col("Rating").alias("rating"),
        F.coalesce(lenient_number("Reviews", "float"), F.lit(-1.0).cast("float")).alias("reviews"),
        F.col("Size").alias("size"),
        digits_to_number("Installs").alias("num_of_installs"),
        lenient_number(price, "double").alias("price"),
        recode("Content_Rating", AGE_LIMITS).alias("age_limit"),
        F.col("Genres").alias("genres"),
        F.col("Current_Ver").alias("version"),
    )
    return typed.where(F.col("age_limit").isNotNull())


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Typed reviews with a sentiment rank; unknown labels (and 'nan') drop."""
    typed = raw.select(
        F.col("App").alias("application_name"),
        F.col("Translated_Review").alias("translated_review"),
        recode("Sentiment", SENTIMENT_RANKS).alias("sentiment_rank"),
        lenient_number("Sentiment_Polarity", "float").alias("sentiment_polarity"),
        lenient_number("Sentiment_Subjectivity", "float").alias("sentiment_subjectivity"),
    )
    return typed.where(F.col("sentiment_rank").isNotNull())


def sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Per app: counts of positive, neutral and negative reviews and mean scores."""
    rank = F.col("sentiment_rank")
    return reviews.groupBy("application_name").agg(
        F.count_if(rank == 1).alias("num_of_positive_sentiments"),
        F.count_if(rank == 0).alias("num_of_neutral_sentiments"),
        F.count_if(rank == -1).alias("num_of_negative_sentiments"),
        F.avg("sentiment_polarity").alias("avg_sentiment_polarity"),
        F.avg("sentiment_subjectivity").alias("avg_sentiment_subjectivity"),
    )


def join_catalog(counts: DataFrame, apps: DataFrame) -> DataFrame:
    """Inner join of per-app counts to the catalog on the exact app name."""
    return counts.join(apps, "application_name", "inner").select(*SENTIMENT_COLUMNS)


def sentiment_by_app(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Sentiment counts and mean scores per app, with the catalog columns."""
    return join_catalog(sentiment_counts(reviews), apps)


def latest_versions(history: DataFrame) -> DataFrame:
    """From an archive of sentiment updates, each app's latest version.

    Counts only grow, so the latest version of an app is the one with the largest
    total count; a catalog row repeated k times keeps its k identical rows.
    """
    total = (
        F.col("num_of_positive_sentiments") + F.col("num_of_neutral_sentiments") + F.col("num_of_negative_sentiments")
    )
    scored = history.withColumn("_total", total)
    best = scored.groupBy(F.col("application_name").alias("_app")).agg(F.max("_total").alias("_best"))
    kept = scored.join(best, (scored["application_name"] == best["_app"]) & (scored["_total"] == best["_best"]))
    return kept.select(*SENTIMENT_COLUMNS)


# ---------------------------------------------------------------- jobs over a data folder


def clean_apps_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw catalog and store it as Parquet (overwrite)."""
    return overwrite_parquet(clean_apps(read_table(spark, data_dir, "apps_raw")), out or work_path(spark, "apps"))


def clean_reviews_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw reviews and store them as Parquet (overwrite)."""
    return overwrite_parquet(
        clean_reviews(read_table(spark, data_dir, "reviews_raw")), out or work_path(spark, "reviews")
    )


def sentiment_by_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sentiment state per app (the batch form of the sentiment stream)."""
    reviews = clean_reviews(read_table(spark, data_dir, "reviews_raw"))
    apps = clean_apps(read_table(spark, data_dir, "apps_raw"))
    return sentiment_by_app(reviews, apps)
