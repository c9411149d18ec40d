"""Reference SQL (DuckDB dialect) for the text jobs, over the raw tables as views."""

# The Unicode White_Space set as a regular-expression class (same text as the jobs use).
WHITESPACE_RUN_SQL = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

TOKENS_SQL = f"""
SELECT tok FROM (SELECT unnest(regexp_split_to_array(value, '{WHITESPACE_RUN_SQL}')) AS tok FROM novel_lines)
WHERE tok <> ''
"""

CLEANED_WORDS_SQL = f"""
SELECT w AS word FROM (SELECT regexp_replace(tok, '[^\\p{{L}}]', '', 'g') AS w FROM ({TOKENS_SQL})) WHERE w <> ''
"""

WORD_LIST_SQL = f"SELECT DISTINCT word FROM ({CLEANED_WORDS_SQL})"

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM novel_lines WHERE value IS NOT NULL)
GROUP BY word
"""

TOTAL_WORDS_SQL = f"SELECT count(*) AS total_words FROM ({TOKENS_SQL})"

VOCABULARY_SIZE_SQL = f"SELECT count(*) AS vocabulary_size FROM ({WORD_LIST_SQL})"

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({CLEANED_WORDS_SQL}) GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

TOP_CONTENT_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({CLEANED_WORDS_SQL})
WHERE word NOT IN (SELECT value FROM stop_words WHERE value IS NOT NULL)
GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

FIRST_LETTER_COUNTS_SQL = f"""
SELECT substr(lower(word), 1, 1) AS letter, count(*) AS count FROM ({WORD_LIST_SQL})
GROUP BY letter ORDER BY count DESC, letter LIMIT 10
"""

LONGEST_WORDS_SQL = f"""
SELECT word, CAST(length(word) AS INTEGER) AS length FROM ({WORD_LIST_SQL})
WHERE length(word) = (SELECT max(length(word)) FROM ({WORD_LIST_SQL}))
"""

ALL_VOWEL_WORDS_SQL = f"""
SELECT word FROM ({WORD_LIST_SQL})
WHERE contains(word, 'a') AND contains(word, 'e') AND contains(word, 'i') AND contains(word, 'o')
  AND contains(word, 'u')
"""

CHAPTER_KEYWORDS_SQL = f"""
WITH marked AS (
  SELECT line_no, value, regexp_full_match(value, '({WHITESPACE_RUN_SQL})?CHAPTER [0-9]+\\.({WHITESPACE_RUN_SQL})?') AS heading
  FROM novel_lines
), chaptered AS (
  SELECT *, coalesce(max(CASE WHEN heading THEN line_no END) OVER (ORDER BY line_no), min(line_no) OVER ()) AS chapter_start
  FROM marked
), counts AS (
  SELECT chapter_start, word, count(*) AS count FROM (
    SELECT chapter_start, lower(regexp_replace(tok, '[^\\p{{L}}]', '', 'g')) AS word
    FROM (SELECT chapter_start, unnest(regexp_split_to_array(value, '{WHITESPACE_RUN_SQL}')) AS tok FROM chaptered WHERE NOT heading)
  ) WHERE word <> '' AND word NOT IN (SELECT lower(value) FROM stop_words WHERE value IS NOT NULL)
  GROUP BY ALL
), scored AS (
  SELECT *, count * ln((SELECT count(DISTINCT chapter_start) FROM counts) / count(*) OVER (PARTITION BY word)) AS score FROM counts
)
SELECT chapter_start, word, count, score FROM scored
QUALIFY row_number() OVER (PARTITION BY chapter_start ORDER BY score DESC, word) <= 10
"""
