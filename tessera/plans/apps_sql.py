"""Reference SQL (DuckDB dialect) for the app catalog and review jobs."""

from tessera.plans.sql_helpers import digits_number_sql, lenient_number_sql

CLEAN_APPS_SQL = f"""
SELECT App AS application_name, Category AS category, Rating AS rating,
       coalesce({lenient_number_sql('Reviews', 'FLOAT')}, CAST(-1 AS FLOAT)) AS reviews,
       Size AS size, {digits_number_sql('Installs')} AS num_of_installs,
       {lenient_number_sql('Price', 'DOUBLE')} AS price,
       CAST(CASE Content_Rating WHEN 'Adults only 18+' THEN 18 WHEN 'Mature 17+' THEN 17 WHEN 'Teen' THEN 12
            WHEN 'Everyone 10+' THEN 10 WHEN 'Everyone' THEN 0 END AS BIGINT) AS age_limit,
       Genres AS genres, Current_Ver AS version
FROM apps_raw
WHERE Content_Rating IN ('Adults only 18+', 'Mature 17+', 'Teen', 'Everyone 10+', 'Everyone')
"""

CLEAN_REVIEWS_SQL = f"""
SELECT App AS application_name, Translated_Review AS translated_review,
       CAST(CASE Sentiment WHEN 'Positive' THEN 1 WHEN 'Neutral' THEN 0 WHEN 'Negative' THEN -1 END AS BIGINT)
         AS sentiment_rank,
       {lenient_number_sql('Sentiment_Polarity', 'FLOAT')} AS sentiment_polarity,
       {lenient_number_sql('Sentiment_Subjectivity', 'FLOAT')} AS sentiment_subjectivity
FROM reviews_raw
WHERE Sentiment IN ('Positive', 'Neutral', 'Negative')
"""

SENTIMENT_BY_APP_SQL = f"""
SELECT s.application_name, s.num_of_positive_sentiments, s.num_of_neutral_sentiments,
       s.num_of_negative_sentiments, s.avg_sentiment_polarity, s.avg_sentiment_subjectivity,
       a.category, a.rating, a.reviews, a.size, a.num_of_installs, a.price, a.age_limit, a.genres, a.version
FROM (SELECT application_name,
             count(*) FILTER (WHERE sentiment_rank = 1) AS num_of_positive_sentiments,
             count(*) FILTER (WHERE sentiment_rank = 0) AS num_of_neutral_sentiments,
             count(*) FILTER (WHERE sentiment_rank = -1) AS num_of_negative_sentiments,
             avg(sentiment_polarity) AS avg_sentiment_polarity,
             avg(sentiment_subjectivity) AS avg_sentiment_subjectivity
      FROM ({CLEAN_REVIEWS_SQL}) GROUP BY application_name) s
JOIN ({CLEAN_APPS_SQL}) a ON a.application_name = s.application_name
"""

ARCHIVE_SENTIMENT_SQL = SENTIMENT_BY_APP_SQL
