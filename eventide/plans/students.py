"""Student-records jobs over ``students``, ``grades`` and the console's
``student_edits`` log: lookups and searches, grade names, table-scale
existence checks, keyed inserts, updates and deletes, and ordered application
of the whole edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import tables as T
from eventide.operators.dedupe import drop_copies
from eventide.sources.tables import read_table

STUDENT_COLUMNS = ["user_id", "name", "gender", "grade_id", "phone", "email", "borndate"]


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit log, one row per edit_id (resent edits repeat their row)."""
    return drop_copies(read_table(spark, data_dir, "student_edits"), ["edit_id"])


def edits_of(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    e = edits(spark, data_dir)
    return e.where(T.edit_action(F.col("action")) == action)


def student_edits_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.apply_edit_log(students(spark, data_dir), edits(spark, data_dir), "user_id", "edit_id")


def student_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each edit of the console did to the student table."""
    return T.edit_outcomes(students(spark, data_dir), edits(spark, data_dir), "user_id", "edit_id")


def student_register_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.insert_if_absent(students(spark, data_dir), edits_of(spark, data_dir, "insert"),
                              "user_id", "edit_id")


def student_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.exists_in(edits(spark, data_dir), students(spark, data_dir), "user_id")


def student_insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    new = edits_of(spark, data_dir, "insert").select(*STUDENT_COLUMNS)
    return T.insert_rows(students(spark, data_dir), new)


def student_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = T.latest_per_key(edits_of(spark, data_dir, "update"), "user_id", "edit_id",
                               STUDENT_COLUMNS[1:])
    return T.update_by_key(students(spark, data_dir), changes, "user_id")


def student_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.delete_by_key(students(spark, data_dir), edits_of(spark, data_dir, "delete"), "user_id")


def student_lookup_by_id(spark: SparkSession, data_dir: str,
                         user_id: str = "S00000000042") -> DataFrame:
    """Bound-parameter lookup: the value never becomes part of the SQL text."""
    return spark.sql("SELECT * FROM {t} WHERE user_id = :uid", args={"uid": user_id},
                     t=students(spark, data_dir))


def student_name_search(spark: SparkSession, data_dir: str, text: str = "ka") -> DataFrame:
    """``name LIKE '%text%'``; wildcards inside ``text`` keep their meaning."""
    s = students(spark, data_dir)
    return s.where(F.col("name").like(f"%{text}%"))


def students_with_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return students(spark, data_dir).where(F.col("grade_id").isNotNull())


def students_below_id(spark: SparkSession, data_dir: str, upper: str = "S00000001000") -> DataFrame:
    """Range read; the comparison is pushed into the Parquet scan."""
    return students(spark, data_dir).where(F.col("user_id") < F.lit(upper))


def student_grade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_table(spark, data_dir, "grades").select(F.col("id").alias("grade_id"),
                                                     F.col("name").alias("grade_name"))
    s = students(spark, data_dir).select("user_id", "name", "grade_id")
    return s.join(g, on="grade_id", how="left").select("user_id", "name", "grade_id", "grade_name")


def student_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return students(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def students_first_ten(spark: SparkSession, data_dir: str, view: str = "students") -> DataFrame:
    """The 10 smallest user ids, read through the catalog by table name."""
    students(spark, data_dir).createOrReplaceTempView(view)
    return spark.table(view).orderBy("user_id").limit(10)


# --------------------------------------------------------------------------- the same results in SQL

_EDITS = "(SELECT DISTINCT * FROM student_edits)"
_COLS = ", ".join(STUDENT_COLUMNS)

STUDENT_REGISTER_IF_ABSENT_SQL = f"""SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY edit_id) AS rn FROM {_EDITS}
  WHERE lower(trim(action)) = 'insert' AND user_id NOT IN (SELECT user_id FROM students)) WHERE rn = 1"""

STUDENT_EXISTS_SQL = """SELECT DISTINCT e.user_id, s.user_id IS NOT NULL AS "exists"
FROM student_edits e LEFT JOIN students s ON e.user_id = s.user_id"""

STUDENT_INSERT_ROWS_SQL = f"""SELECT {_COLS} FROM students UNION ALL
SELECT {_COLS} FROM {_EDITS} WHERE lower(trim(action)) = 'insert'"""

STUDENT_UPDATE_BY_KEY_SQL = f"""WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY edit_id DESC) AS rn
  FROM {_EDITS} WHERE lower(trim(action)) = 'update') WHERE rn = 1)
SELECT s.user_id, """ + ", ".join(
    f"CASE WHEN c.user_id IS NOT NULL THEN c.{x} ELSE s.{x} END AS {x}" for x in STUDENT_COLUMNS[1:]
) + " FROM students s LEFT JOIN c ON s.user_id = c.user_id"

STUDENT_DELETE_BY_KEY_SQL = f"""SELECT * FROM students WHERE user_id NOT IN (
  SELECT user_id FROM {_EDITS} WHERE lower(trim(action)) = 'delete')"""

STUDENT_LOOKUP_BY_ID_SQL = "SELECT * FROM students WHERE user_id = 'S00000000042'"
STUDENT_NAME_SEARCH_SQL = "SELECT * FROM students WHERE name LIKE '%ka%'"
STUDENTS_WITH_GRADE_SQL = "SELECT * FROM students WHERE grade_id IS NOT NULL"
STUDENTS_BELOW_ID_SQL = "SELECT * FROM students WHERE user_id < 'S00000001000'"
STUDENT_GRADE_NAMES_SQL = """SELECT s.user_id, s.name, s.grade_id, g.name AS grade_name
FROM students s LEFT JOIN grades g ON g.id = s.grade_id"""
STUDENT_COUNT_SQL = "SELECT count(*) AS row_count FROM students"
STUDENTS_FIRST_TEN_SQL = "SELECT * FROM students ORDER BY user_id COLLATE \"C\" LIMIT 10"

STUDENT_EDIT_OUTCOMES_SQL = f"""WITH e AS (SELECT edit_id, user_id, lower(trim(action)) AS act FROM {_EDITS}),
p AS (SELECT e.*, coalesce(last_value(CASE act WHEN 'insert' THEN true WHEN 'delete' THEN false END IGNORE NULLS) OVER (
    PARTITION BY e.user_id ORDER BY edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  s.user_id IS NOT NULL) AS there FROM e LEFT JOIN students s ON e.user_id = s.user_id)
SELECT edit_id, user_id, CASE WHEN act NOT IN ('insert', 'update', 'delete') THEN 'ignored'
  WHEN act = 'insert' THEN CASE WHEN there THEN 'duplicate' ELSE 'inserted' END
  WHEN there THEN act || 'd' ELSE 'not_found' END AS outcome FROM p"""
