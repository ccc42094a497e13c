"""Text-line jobs over ``text_lines``: word counts (total and running), line
lengths, comma tokens, a length filter, and lines as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import java_split
from eventide.operators.running import running_count
from eventide.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def words(text: DataFrame) -> DataFrame:
    """(line_no, position, word): split on single spaces, trailing empty tokens dropped."""
    return text.select("line_no", F.posexplode(java_split(F.col("line"), " "))
                       .alias("position", "word")).withColumn("position", F.col("position").cast("int"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    w = words(lines(spark, data_dir))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences numbered per word in (line, position) order; a frequent word
    is still spread over many tasks by the two-level scan."""
    w = words(lines(spark, data_dir))
    out = running_count(w, "word", ["line_no", "position"])
    return out.select("line_no", "position", "word", "running_count")


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in Unicode code points, no trimming."""
    return lines(spark, data_dir).select("line_no", F.char_length("line").cast("int").alias("length"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    t = lines(spark, data_dir)
    return t.select("line_no", F.posexplode(java_split(F.col("line"), ","))
                    .alias("position", "token")).withColumn("position", F.col("position").cast("int"))


def lines_of_length_three(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return lines(spark, data_dir).where(F.char_length("line") == n).select("line_no", "line")


def text_file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message value per line, empty lines included."""
    return lines(spark, data_dir).select("line_no", F.col("line").alias("value"))


# --------------------------------------------------------------------------- the same results in SQL

# Java-style split on one character: trailing separators removed first, an empty
# line is one empty token, a line of separators gives none.
_SPLIT = """(SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, '{s}') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, '{s}'), '{s}') END AS t FROM text_lines)"""

_WORDS = f"""(SELECT line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word
  FROM {_SPLIT.format(s=' ')})"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS word_count FROM {_WORDS} GROUP BY word"
RUNNING_WORD_COUNT_SQL = f"""SELECT line_no, position, word,
  row_number() OVER (PARTITION BY word ORDER BY line_no, position) AS running_count FROM {_WORDS}"""
LINE_LENGTHS_SQL = "SELECT line_no, length(line)::INTEGER AS length FROM text_lines"
LINE_TOKENS_SQL = f"""SELECT line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS token
FROM {_SPLIT.format(s=',')}"""
LINES_OF_LENGTH_THREE_SQL = "SELECT line_no, line FROM text_lines WHERE length(line) = 3"
TEXT_FILE_TO_TOPIC_SQL = "SELECT line_no, line AS value FROM text_lines"
