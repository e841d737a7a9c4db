"""Tests for table consistency under job failures, reruns and unexpected input files."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.building import make_edge_case_panel, write
from tests.comparing import assert_same_rows
from tickloom.functions.frames import create_local_df
from tickloom.plans.combine import combine_partitions
from tickloom.sources import files, ranges, tables
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.scratch import materialize, scratch_root, temporary_scratch_dir

LARGE_ID = 1 << 40


def make_versioned_rows(spark, *rows):
    return create_local_df(spark, rows, "id bigint, version int, note string")


def open_table(spark, base_dir) -> KeyedTable:
    return KeyedTable(spark, f"{base_dir}/table", ["id"], ["version"])


def count_rows_by_file(base_dir) -> dict:
    return {
        file: pq.read_metadata(file).num_rows for file in base_dir.rglob("*.parquet")
    }


def test_upsert_keeps_highest_version_without_rewriting_files(spark, tmp_path):
    open_table(spark, tmp_path).upsert(
        make_versioned_rows(
            spark, (1, None, "a"), (2, 5, "b"), (3, 5, "c"), (LARGE_ID, 1, "far")
        )
    )
    initial_files = count_rows_by_file(tmp_path).keys()
    for _ in range(2):
        open_table(spark, tmp_path).upsert(
            make_versioned_rows(
                spark, (1, 0, "new"), (2, 4, "old"), (3, 5, "tie"), (-1, 1, "in")
            )
        )
    expected = make_versioned_rows(
        spark,
        (-1, 1, "in"),
        (1, 0, "new"),
        (2, 5, "b"),
        (3, 5, "tie"),
        (LARGE_ID, 1, "far"),
    )
    assert_same_rows(tables.read_parquet(spark, f"{tmp_path}/table"), expected)
    assert initial_files and initial_files < count_rows_by_file(tmp_path).keys()


def test_sparse_upserts_have_bounded_write_amplification(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.create(
        spark.range(200_000).selectExpr(
            "id * 50000 AS id", "0 AS version", "md5(string(id)) AS note"
        )
    )
    initial_files, rows_written = count_rows_by_file(tmp_path), {}
    for batch in range(1, 9):
        table.upsert(
            make_versioned_rows(
                spark,
                *(
                    ((2000 * i + batch % 4) * 50_000, batch, "corrected")
                    for i in range(100)
                ),
            )
        )
        rows_written |= {
            file: n
            for file, n in count_rows_by_file(tmp_path).items()
            if file not in initial_files
        }
        assert sum(rows_written.values()) <= (100 if batch < 4 else 250) * batch
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 199_600,
        5: 100,
        6: 100,
        7: 100,
        8: 100,
    }
    assert (
        len(list(tmp_path.glob("table/segments/*"))) - len(table.unused_folders()) <= 4
    )
    assert not all(file.exists() for file in rows_written) and all(
        file.exists() for file in initial_files
    )


def test_full_compaction_of_initially_empty_table_preserves_rows(spark, tmp_path):
    open_table(spark, tmp_path).upsert(make_versioned_rows(spark))
    for batch in range(5):
        open_table(spark, tmp_path).upsert(
            make_versioned_rows(spark, (0, batch, "hot"), (batch + 1, 0, "new"))
        )
    expected = make_versioned_rows(
        spark, (0, 4, "hot"), *((key, 0, "new") for key in range(1, 6))
    )
    assert_same_rows(open_table(spark, tmp_path).read(), expected)


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    initial_df = make_versioned_rows(spark, (1, 1, "a"), (2, 1, "b"))
    updates_df = make_versioned_rows(spark, (2, 2, "new"), (3, 1, "c"))
    open_table(spark, tmp_path).upsert(initial_df)
    files_before = count_rows_by_file(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(1).selectExpr(
            "id", "0 AS version", "string(raise_error('stopped')) AS note"
        )
        open_table(spark, tmp_path).upsert(failing_df)
    assert (
        count_rows_by_file(tmp_path) == files_before
        and not open_table(spark, tmp_path).unused_folders()
    )

    def fail_after_partial_write(spark, path, content):
        original_write_text(spark, path, content[:9])
        raise InterruptedError

    original_write_text = files.write_text
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_after_partial_write)
        open_table(spark, tmp_path).upsert(updates_df)
    assert_same_rows(open_table(spark, tmp_path).read(), initial_df)
    assert (
        count_rows_by_file(tmp_path) == files_before
        and not open_table(spark, tmp_path).unused_folders()
    )

    open_table(spark, tmp_path).upsert(updates_df)
    assert_same_rows(
        open_table(spark, tmp_path).read(),
        make_versioned_rows(spark, (1, 1, "a"), (2, 2, "new"), (3, 1, "c")),
    )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.upsert(make_versioned_rows(spark, (1, 1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.upsert(make_versioned_rows(spark, (2, 1, "b")))


@pytest.mark.parametrize("max_cells", [5, 1000])
def test_id_range_predicate_matches_ids_and_is_pushed_down(
    spark, tmp_path, monkeypatch, capsys, max_cells
):
    monkeypatch.setattr(ranges, "MAX_CELLS", max_cells)
    ids = [-(2**63), -1, 2**63 - 1, *(i**3 << 16 for i in range(300))]
    predicate = ranges.id_range_predicate(
        create_local_df(spark, [(key,) for key in [None, *ids]], "id bigint"), "id"
    )
    df = tables.write_parquet(
        create_local_df(spark, [(key,) for key in [*ids, 2**62]], "id bigint"),
        f"{tmp_path}/ids",
    )
    assert sorted(row.id for row in df.where(predicate).collect()) == sorted(ids)
    df.where(predicate).explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out


def test_read_rejects_incomplete_table_until_rewritten(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(Exception, match="stopped"):
        tables.write_parquet(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id"),
            path,
        )
    with pytest.raises(ValueError, match="incomplete"):
        tables.read_parquet(spark, path, "id bigint")
    tables.write_parquet(spark.range(9), path)
    assert tables.read_parquet(spark, path).count() == 9


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    df = create_local_df(
        spark,
        [(' a "b", c ', 0.1 + 0.2), ("größe\nzwei", 5e-324)],
        "name string, value double",
    )
    assert_same_rows(tables.write_csv(df, str(tmp_path / "out")), df, rtol=0, atol=0)


@pytest.fixture
def delivery(tmp_path) -> pd.DataFrame:
    panel = make_edge_case_panel(100)
    for partition_id, pdf in panel.groupby("partition_id"):
        write(
            pdf.drop(columns="partition_id"),
            tmp_path / f"raw/partition_id={partition_id}/part-0.parquet",
        )
    return panel


def test_combine_partitions_is_idempotent(spark, tmp_path, delivery):
    for _ in range(2):
        assert_same_rows(
            combine_partitions(spark, f"{tmp_path}/raw", f"{tmp_path}/combined"),
            delivery,
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda pdf: pdf.drop(columns="feature_07"),
        lambda pdf: pdf.assign(extra=1),
        lambda pdf: pdf.astype({"time_id": "int64"}),
    ],
)
def test_combine_partitions_rejects_schema_mismatch(spark, tmp_path, delivery, damage):
    write(
        damage(delivery.drop(columns="partition_id")),
        tmp_path / "raw/partition_id=9/part-0.parquet",
    )
    with pytest.raises(ValueError, match="partition_id=9 differs"):
        combine_partitions(spark, f"{tmp_path}/raw", f"{tmp_path}/combined")
    assert not (tmp_path / "combined").exists()


def test_materialized_tables_use_scratch_root_and_are_deleted_with_temporary_dir(spark):
    [persistent_file, *_] = materialize(spark.range(3), "numbers").inputFiles()
    with temporary_scratch_dir(spark):
        [temp_file, *_] = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        scratch_root(spark).removeprefix("file:") in file
        for file in (persistent_file, temp_file)
    )
    assert files.exists(spark, persistent_file) and not files.exists(spark, temp_file)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))
