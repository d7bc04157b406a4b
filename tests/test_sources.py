"""Tests for readers, versioned folders, keyed tables and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_sorted_rows
from triptych.sources import scratch
from triptych.sources.delimited import Dialect, read_delimited
from triptych.sources.orc import read_orc
from triptych.sources.versions import publish, read_published


def test_unquoted_dump_preserves_text_and_reads_missing_fields_as_null(spark, tmp_path):
    values = [*EDGE_CASE_TEXTS, "", "\\N"]
    for part in "ab":
        (tmp_path / f"{part}.tsv").write_text(
            "id\tTitle\n" + "".join(f"{part}\t{value}\n" for value in values)
        )
    expected = [
        (part, value) for part in "ab" for value in [*EDGE_CASE_TEXTS, None, None]
    ]
    assert_same_rows(read_delimited(spark, str(tmp_path), ["id", "title"]), expected)


def test_quoted_dump_with_custom_delimiter_and_null_marker(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id;title\n1;"two\nlines; ""quoted"""\n2;-\n3;\\N\n'
    )
    dump_df = read_delimited(
        spark, str(tmp_path), ["id", "title"], Dialect(";", "-", quoted=True)
    )
    assert collect_sorted_rows(dump_df) == [
        ("1", 'two\nlines; "quoted"'),
        ("2", None),
        ("3", "\\N"),
    ]


def test_read_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("title\tid\nx\t1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_delimited(spark, str(tmp_path), ["id", "title"]).collect()


def test_read_orc_rejects_missing_required_column(spark, tmp_path):
    spark.range(2).selectExpr("int(id) AS ID").write.orc(str(tmp_path / "orc"))
    assert read_orc(spark, str(tmp_path / "orc"), {"id": "bigint"}).dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(ValueError, match="views"):
        read_orc(spark, str(tmp_path / "orc"), {"id": "bigint", "views": "bigint"})


def test_failed_write_preserves_published_rows(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).select(expr("IF(id < 8, id, raise_error('stopped')) AS id")),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,), (1,)]
    assert collect_sorted_rows(publish(spark.range(5, 6), str(tmp_path))) == [(5,)]
    assert (tmp_path / "keep.txt").exists()


def test_empty_partitioned_result_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("'a' AS split", "id")
    assert publish(empty_df, str(tmp_path), ["split"]).dtypes == empty_df.dtypes


def test_reading_unpublished_folder_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark) as retain:
        inner_df = scratch.materialize(outer_df)
        result_df = retain(inner_df)
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (outer_df, inner_df, result_df)
    ]
    assert files_exist == [True, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)
