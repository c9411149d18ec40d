import pytest
from tessera.functions.text import capitalize_first, cleaned_words, contains_all, space_pieces, whitespace_tokens
from tessera.plans import text, text_sql
from tests.support import assert_matches_sql

# Made-up lines for the test: odd spacing, tabs, no-break spaces, punctuation and accents.
LINES = [
    ("The  cat\tsat\u00a0on the mat. ",),
    ("",),
    ("   ",),
    ("café, naïve -- ... the The aeiou",),
    ("EDUCATION education \u3000ideographic",),
    (None,),
]


def test_whitespace_tokens(spark):
    df = spark.createDataFrame(LINES, "value string")
    rows = [r.t for r in df.select(whitespace_tokens("value").alias("t")).collect()]
    assert rows[0] == ["The", "cat", "sat", "on", "the", "mat."]
    assert rows[1] == [] and rows[2] == []
    assert rows[4] == ["EDUCATION", "education", "ideographic"]


def test_space_pieces_keep_empties(spark):
    df = spark.createDataFrame([(" a  b ",), ("",)], "value string")
    rows = [r.t for r in df.select(space_pieces("value").alias("t")).collect()]
    assert rows == [["", "a", "", "b", ""], [""]]


def test_cleaned_words(spark):
    df = spark.createDataFrame(LINES, "value string")
    rows = [r.w for r in df.select(cleaned_words("value").alias("w")).collect()]
    assert rows[0] == ["The", "cat", "sat", "on", "the", "mat"]
    assert rows[3] == ["café", "naïve", "the", "The", "aeiou"]


@pytest.mark.parametrize(
    "city,expected",
    [("á coruña", "Á coruña"), ("new york", "New york"), ("", ""), (None, None), ("ßad", "SSad"), ("x", "X")],
)
def test_capitalize_first(spark, city, expected):
    row = spark.createDataFrame([(city,)], "c string").select(capitalize_first("c").alias("v")).first()
    assert row.v == expected


def test_contains_all(spark):
    df = spark.createDataFrame([("aeiou",), ("education",), ("EDUCATION",), ("sequoia",), ("áeiou",)], "w string")
    loose = [r.w for r in df.where(contains_all("w", "aeiou")).collect()]
    strict = [r.w for r in df.where(contains_all("w", "aeiou", strict=True)).collect()]
    assert loose == ["aeiou", "education", "sequoia"]
    assert strict == ["education", "sequoia"]


def test_word_count_on_made_up_lines(spark):
    df = spark.createDataFrame(LINES, "value string")
    counts = {r.word: r["count"] for r in text.word_count(df).collect()}
    # double space and trailing space (2), blank line (1), four pieces of the three-space line (4)
    assert counts[""] == 2 + 1 + 4
    assert counts["the"] == 2 and counts["The"] == 2
    assert counts["cat\tsat\u00a0on"] == 1 and counts["mat."] == 1


def test_total_and_vocabulary(spark):
    df = spark.createDataFrame(LINES, "value string")
    assert text.total_words(df).first().total_words == 6 + 7 + 3
    vocab = text.vocabulary_size(df).first().vocabulary_size
    assert vocab == len({"The", "cat", "sat", "on", "the", "mat", "café", "naïve", "aeiou", "EDUCATION", "education", "ideographic"})


def test_longest_and_vowels(spark):
    df = spark.createDataFrame(LINES, "value string")
    assert sorted(r.word for r in text.longest_words(df).collect()) == ["ideographic"]
    assert sorted(r.word for r in text.all_vowel_words(df).collect()) == ["aeiou", "education"]


def test_first_letters_fold_case(spark):
    df = spark.createDataFrame([("The the Tiny apple Apple",)], "value string")
    rows = [(r.letter, r["count"]) for r in text.first_letter_counts(df).collect()]
    assert rows == [("t", 3), ("a", 2)]


JOBS = [
    "word_count", "total_words", "vocabulary_size", "top_words", "top_content_words", "first_letter_counts",
    "longest_words", "all_vowel_words", "chapter_keywords"
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_text_jobs_match_reference_sql(spark, tables_root, folder, name):
    path = f"{tables_root}/{folder}"
    got = assert_matches_sql(getattr(text, f"{name}_job")(spark, path), getattr(text_sql, name.upper() + "_SQL"), path)
    assert got


def test_chapter_keywords_on_made_up_lines(spark):
    lines = ["whale whale Sea", "CHAPTER 1.", "the Whale hunts, hunts", "\u00a0CHAPTER 1. ", "sea SEA", "CHAPTER 2. Home", "CHAPTER 3."]
    df = spark.createDataFrame(list(enumerate(lines, 10)), "line_no long, value string")
    got = text.chapter_keywords(df, spark.createDataFrame([("The",), (None,)], "value string"), k=2).collect()
    chapters = {}
    for row in sorted(got, key=lambda r: (r.chapter_start, -r.score, r.word)):
        chapters.setdefault(row.chapter_start, []).append((row.word, row["count"]))
    # "CHAPTER 2. Home" is a line of the chapter that starts at 13; the last chapter has no words.
    assert chapters == {10: [("whale", 2), ("sea", 1)], 11: [("hunts", 2), ("whale", 1)], 13: [("chapter", 1), ("home", 1)]}
