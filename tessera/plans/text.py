"""Text workload: word counts, vocabulary, stop words and word-list statistics.

Input is a table of lines (column ``value``). Tokens never leave the JVM: splitting,
cleaning and counting are native expressions and aggregations, and every count uses
partial aggregation, so a very frequent word costs one record per map task.

Two tokenisations are used, as the jobs require:

* raw pieces split at each single space (``word_count``), empty pieces kept;
* white-space tokens (the Unicode White_Space set), and from them cleaned words that
  keep only Unicode letters, case preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS, cleaned_words, contains_all, initial, space_pieces, whitespace_tokens
from tessera.operators.joins import anti_join, bounded_broadcast
from tessera.operators.ordering import greatest_before
from tessera.session import materialize
from tessera.sources.files import read_table


CHAPTER_HEADING = f"^{WHITESPACE_CLASS}*CHAPTER [0-9]+\\.{WHITESPACE_CLASS}*$"


def lines_of(spark: SparkSession, data_dir: str, table: str = "novel_lines") -> DataFrame:
    return read_table(spark, data_dir, table).select("value")


def words(lines: DataFrame) -> DataFrame:
    """One row per cleaned word occurrence (column ``word``)."""
    return lines.select(F.explode(cleaned_words("value")).alias("word"))


def word_list(lines: DataFrame) -> DataFrame:
    """The distinct cleaned words."""
    return words(lines).distinct()


def top_by_count(counts: DataFrame, label: str, k: int) -> DataFrame:
    """The k rows with the largest ``count``, ties by ``label`` in code point order."""
    return counts.orderBy(F.col("count").desc(), F.col(label).asc()).limit(k)


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each raw single-space piece, empty pieces included; case kept."""
    pieces = lines.where(F.col("value").isNotNull()).select(F.explode(space_pieces("value")).alias("word"))
    return pieces.groupBy("word").agg(F.count("*").alias("count"))


def total_words(lines: DataFrame) -> DataFrame:
    """Number of white-space tokens before any cleaning."""
    return lines.agg(F.coalesce(F.sum(F.size(whitespace_tokens("value"))), F.lit(0)).cast("bigint").alias("total_words"))


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Number of distinct cleaned words (case-sensitive, exact code points)."""
    return word_list(lines).agg(F.count("*").alias("vocabulary_size"))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words."""
    return top_by_count(words(lines).groupBy("word").agg(F.count("*").alias("count")), "word", k)


def top_content_words(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words that are not stop words (exact, case-sensitive).

    Words are counted first, so the stop list is matched against distinct words only.
    """
    counts = words(lines).groupBy("word").agg(F.count("*").alias("count"))
    kept = anti_join(counts, stop_words.select(F.col("value").alias("word")), "word")
    return top_by_count(kept, "word", k)


def first_letter_counts(lines: DataFrame, lower: bool = True, k: int = 10) -> DataFrame:
    """The k most common initials in the word list (lower-cased by default)."""
    letters = word_list(lines).groupBy(initial("word", lower).alias("letter")).agg(F.count("*").alias("count"))
    return top_by_count(letters, "letter", k)


def longest_words(lines: DataFrame) -> DataFrame:
    """Every word of the word list whose length (in code points) is the greatest."""
    listed = word_list(lines).select("word", F.length("word").alias("length"))
    longest = listed.agg(F.max("length").alias("length"))
    return listed.join(bounded_broadcast(longest, 1), "length").select("word", "length")


def all_vowel_words(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Words of the word list holding each of a, e, i, o, u (case-sensitive)."""
    return word_list(lines).where(contains_all("word", "aeiou", strict))


def chapter_keywords(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The k words that set each chapter apart: frequent in it, and found in few others.

    A chapter begins at the first line and at every heading (``CHAPTER 12.``), and is named by
    that line's number. Case does not matter. A word's score is its count times the logarithm of all
    chapters with words over those with this word; ties go by word.
    """
    heading = F.col("value").rlike(CHAPTER_HEADING)
    placed = greatest_before(lines.select("line_no", "value"), [], "line_no", F.when(heading, F.col("line_no")), "_heading")
    first = lines.agg(F.min("line_no")).scalar()
    found = placed.where(~heading).select(
        F.coalesce("_heading", first).alias("chapter_start"), F.explode(cleaned_words("value")).alias("word")
    )
    counts = found.groupBy("chapter_start", F.lower("word").alias("word")).agg(F.count("*").alias("count"))
    counts = materialize(anti_join(counts, stop_words.select(F.lower("value").alias("word")), "word"), "chapter-words")
    chapters = counts.agg(F.count_distinct("chapter_start")).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("_chapters"))
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.ln(chapters / F.col("_chapters")))
    best = Window.partitionBy("chapter_start").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).select("chapter_start", "word", "count", "score")


# ---------------------------------------------------------------- jobs over a data folder


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(lines_of(spark, data_dir))


def total_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_words(lines_of(spark, data_dir))


def vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_size(lines_of(spark, data_dir))


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(lines_of(spark, data_dir))


def top_content_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_content_words(lines_of(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def first_letter_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_letter_counts(lines_of(spark, data_dir))


def longest_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_words(lines_of(spark, data_dir))


def all_vowel_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_vowel_words(lines_of(spark, data_dir))


def chapter_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chapter_keywords(read_table(spark, data_dir, "novel_lines"), read_table(spark, data_dir, "stop_words"))
