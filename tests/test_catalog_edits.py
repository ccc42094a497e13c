"""Edits that rewrite a catalog table, with their counts."""

import uuid

import pytest

from eventide.operators import tables as T
from eventide.plans import students
from eventide.session import shared_dir
from eventide.sinks import catalog

SCHEMA = "id long, name string"


@pytest.fixture()
def table(spark):
    """A made-up table; ``folder`` holds its versions."""
    name, folder = f"people_{uuid.uuid4().hex}", shared_dir(spark, f"tables-{uuid.uuid4().hex}")
    catalog.create_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA), name, folder)
    yield name, folder
    spark.sql(f"DROP TABLE {name}")


def rows_of(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_single_edits_report_their_counts(spark, table):
    name, folder = table

    def edit(function, rows):
        other = spark.createDataFrame(rows, SCHEMA)
        return tuple(catalog.edit_table(spark, name, folder, "id", lambda before: function(before, other)))

    assert edit(T.insert_rows, [(1, "again"), (4, "d")]) == (2, 0, 0)
    assert edit(lambda before, keys: T.delete_by_key(before, keys, "id"), [(1, None), (9, None)]) == (0, 0, 2)
    assert edit(lambda before, changes: T.update_by_key(before, changes, "id"), [(2, None), (3, None), (9, "x")]) == (0, 1, 0)
    candidates = spark.createDataFrame([(4, "late", 1), (5, "second", 3), (5, "first", 2)], f"{SCHEMA}, at long")
    added = catalog.edit_table(spark, name, folder, "id", lambda before: before.unionByName(
        T.insert_if_absent(before, candidates, "id", "at")))
    assert tuple(added) == (1, 0, 0)
    assert sorted(rows_of(spark, name), key=str) == sorted([(2, None), (3, None), (4, "d"), (5, "first")], key=str)


def test_a_failed_edit_leaves_the_table_alone(spark, table):
    name, folder = table
    before = spark.table(name).count()
    with pytest.raises(Exception, match="made up"):
        catalog.edit_table(spark, name, folder, "id", lambda rows: rows.selectExpr("id", "raise_error('made up') as name"))
    assert spark.table(name).count() == before


def test_the_student_log_applied_twice_changes_nothing_more(spark, sf0001):
    name, folder = f"students_{uuid.uuid4().hex}", shared_dir(spark, f"tables-{uuid.uuid4().hex}")
    catalog.create_table(students.students(spark, sf0001), name, folder)
    edits = students.edits(spark, sf0001)
    want = students.student_edits_apply(spark, sf0001)
    first = catalog.apply_edits(edits, name, folder, "user_id", "edit_id")
    assert min(first) > 0
    assert first.inserted - first.deleted == want.count() - students.students(spark, sf0001).count()
    assert spark.table(name).exceptAll(want).count() == want.exceptAll(spark.table(name)).count() == 0
    assert tuple(catalog.apply_edits(edits, name, folder, "user_id", "edit_id")) == (0, 0, 0)
    spark.sql(f"DROP TABLE {name}")
