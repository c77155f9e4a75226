"""The verse corpus: word counts, frequency sketches and Pig Latin.

Words are maximal runs of Unicode letters and digits in the lower-cased text;
every other character (apostrophes, hyphens, punctuation, white space)
separates words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.functions.text import pig_latin, pig_latin_by_token, words
from stackline.operators.sketches import heavy_hitters
from stackline.sources.tables import read_table

# Summary size for the heavy-word sketch: its error bound N / (k + 1) stays below 0.05% of N.
HEAVY_COUNTERS = 2000
# Report words whose estimate reaches 0.35% of N: every word at 0.5% or more of N is
# reported (its estimate is at least 0.45% of N) and none below 0.25% (an estimate never
# exceeds the true count).
HEAVY_SHARE = 0.0035


# Word counts and whole-line Pig Latin, in DuckDB SQL over the input tables as views.
WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(value), '[\p{L}\p{Nd}]+')) AS word FROM verse_lines)
GROUP BY word
"""

PIG_LATIN_SQL = r"""
SELECT file_path, line_no,
       CASE WHEN value IS NULL THEN ''
            WHEN starts_with(t, 'y') THEN t || 'yay'
            WHEN NOT regexp_matches(t, '[aeiou,]') THEN t || 'ay'
            WHEN regexp_matches(t, '^[aeiou,]') THEN t || 'yay'
            ELSE substr(t, length(p) + 1) || p || 'ay' END AS pig
FROM (SELECT file_path, line_no, value, lower(value) AS t,
             regexp_extract(lower(value), '^[^aeiou,]*') AS p FROM verse_lines)
"""


def verse_words(lines: DataFrame) -> DataFrame:
    return lines.select("file_path", F.explode(words(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, n`` over all lines; counted with a partial (map-side) aggregate."""
    return verse_words(lines).groupBy("word").agg(F.count("*").alias("n"))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs in the verse corpus, repeated lines included."""
    return word_counts(read_table(spark, folder, "verse_lines"))


def pig_latin_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each verse line rewritten into Pig Latin as one word."""
    lines = read_table(spark, folder, "verse_lines")
    return lines.select("file_path", "line_no", pig_latin(F.col("value")).alias("pig"))


def pig_latin_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each verse line rewritten into Pig Latin word by word."""
    lines = read_table(spark, folder, "verse_lines")
    return lines.select("file_path", "line_no", pig_latin_by_token(F.col("value")).alias("pig"))


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent words with estimated counts, from one bounded-memory pass."""
    w = verse_words(read_table(spark, folder, "verse_lines"))
    est, total = heavy_hitters(w, "word", HEAVY_COUNTERS)
    return est.where(F.col("n_est") >= F.lit(HEAVY_SHARE * total)).select(
        F.col("item").alias("word"), F.col("n_est").cast("bigint").alias("n_est")
    )


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per verse file (HyperLogLog++, 1% relative standard deviation)."""
    lines = read_table(spark, folder, "verse_lines")
    per_file = lines.select("file_path", F.explode_outer(words(F.col("value"))).alias("word"))
    return per_file.groupBy("file_path").agg(
        F.coalesce(F.approx_count_distinct("word", 0.01), F.lit(0)).cast("bigint").alias("distinct_words")
    )


def verse_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """How characteristic each word is of each file: its count there times ln(files / files with the word)."""
    lines = read_table(spark, folder, "verse_lines")
    files = lines.agg(F.count_distinct("file_path")).first()[0]
    counts = verse_words(lines).groupBy("file_path", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.col("n") * F.log(F.lit(float(files)) / F.col("files"))
    return counts.join(spread, "word").select("file_path", "word", "n", score.alias("score"))
