from pathlib import Path

import pytest

from namesake.sources.stored import KeyedTable, StoredTable
from tests.support import rows, table

SCHEMA = "id int, version int, name string"


def test_missing_table_reads_empty_and_labelled_append_is_idempotent(spark, output):
    stored_table = StoredTable(spark, output, SCHEMA)
    assert not stored_table.exists()
    assert rows(stored_table.read()) == []

    stored_table.append(table(spark, SCHEMA, [(1,)]), "first")
    stored_table.append(table(spark, SCHEMA, [(2,)]), "first")
    stored_table.append(table(spark, SCHEMA, [(3,)]))
    assert rows(stored_table.read()) == [(1, None, None), (3, None, None)]


def test_replace_can_read_from_same_table_and_keeps_old_files(spark, output):
    stored_table = StoredTable(spark, output, SCHEMA)
    stored_table.append(table(spark, SCHEMA, [(1,), (2,)]))
    stored_table.replace(stored_table.read().filter("id = 2"))
    assert rows(stored_table.read(), "id") == [(2,)]
    (obsolete_dir,) = stored_table.obsolete_folders()
    assert Path(obsolete_dir, "_SUCCESS").exists()


def test_failed_write_leaves_table_unchanged(spark, output):
    stored_table = StoredTable(spark, output, SCHEMA)
    stored_table.replace(table(spark, SCHEMA, [(1,), (2,)]))
    with pytest.raises(Exception, match="disk full"):
        stored_table.replace(
            stored_table.read().selectExpr(
                "id", "version", "IF(id = 2, raise_error('disk full'), '') AS name"
            )
        )
    assert rows(stored_table.read(), "id") == [(1,), (2,)]


def test_append_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, output, SCHEMA).append(
            table(spark, SCHEMA, []), "../elsewhere"
        )


@pytest.mark.parametrize("compact_after", [2, 32])
def test_merge_keeps_highest_version_regardless_of_batch_order(
    spark, output, compact_after
):
    keyed_table = KeyedTable(spark, output, SCHEMA, ["id"], ["version"], compact_after)
    keyed_table.replace(
        table(spark, SCHEMA, [(1, None, "start"), (2, None, "untouched")])
    )
    for batch in (
        [(1, 5, "newest"), (3, 1, "added")],
        [(1, 5, "newest")],
        [(1, 4, "late"), (3, 2, "changed")],
    ):
        keyed_table.merge(table(spark, SCHEMA, batch))
    assert rows(keyed_table.read(), "id", "name") == [
        (1, "newest"),
        (2, "untouched"),
        (3, "changed"),
    ]
    assert bool(keyed_table.obsolete_folders()) == (compact_after == 2)
