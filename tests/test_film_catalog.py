"""Tests for curated tables: layout, statistics, idempotent rebuilds, and layout-dependent query plans."""

import uuid

import pytest

from tests import awkward
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows
from triptych.films import genres
from triptych.films.catalog import DelimitedDumps, FilmCatalog, ParquetDumps
from triptych.films.dumps import DUMPS
from triptych.plans import films
from triptych.sources import files
from triptych.sources.catalog import (
    TableLayout,
    estimate_bucket_count,
    describe_table,
    read_table,
    write_table,
)
from triptych.sources.versions import VersionedFolder


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def catalog(spark, tmp_path, database):
    awkward.write_dumps(tmp_path / "dumps")
    return FilmCatalog(
        spark,
        DelimitedDumps(str(tmp_path / "dumps")),
        database,
        str(tmp_path / "tables"),
    )


def test_builds_bucketed_tables_with_statistics_from_delimited_dumps(
    spark, catalog, database, awkward_dir
):
    summary = {row.table_name: row for row in catalog.build().collect()}
    for name, dump in DUMPS.items():
        expected_df = dump.curate(ParquetDumps(awkward_dir).read(spark, name))
        assert_same_rows(
            spark.table(f"{database}.{name}").select(expected_df.columns), expected_df
        )
        table_info = describe_table(spark, f"{database}.{name}")
        assert table_info.layout == TableLayout(dump.key, dump.partition_column, 4)
        assert table_info.num_rows == summary[name].num_rows == expected_df.count()
        assert table_info.size_in_bytes > 0
    assert {table.name for table in spark.catalog.listTables(database)} == set(DUMPS)


def test_query_results_match_for_delimited_and_parquet_dumps(
    spark, awkward_dir, tmp_path
):
    awkward.write_dumps(tmp_path)
    assert_same_rows(
        films.all_genre_profiles(spark, str(tmp_path)),
        films.all_genre_profiles(spark, awkward_dir),
    )


def test_table_is_reused_until_source_dump_changes(catalog, tmp_path):
    original_df = catalog.table("title_ratings")
    original_count = original_df.count()
    assert catalog.table("title_ratings").inputFiles() == original_df.inputFiles()
    (tmp_path / "dumps/title_ratings_csv/more.tsv").write_text(
        "tconst\taverageRating\tnumVotes\ntt1\t5\t6\n"
    )
    assert catalog.table("title_ratings").count() == original_count + 1


def test_dropped_table_is_reregistered_from_existing_files(spark, catalog, database):
    original_df = catalog.table("title_basics")
    rows = collect_sorted_rows(original_df)
    paths = sorted(original_df.inputFiles())
    spark.sql(f"DROP TABLE {database}.title_basics")
    reregistered_df = catalog.table("title_basics")
    assert (
        collect_sorted_rows(reregistered_df),
        sorted(reregistered_df.inputFiles()),
    ) == (rows, paths)
    assert describe_table(spark, f"{database}.title_basics").layout == TableLayout(
        "tconst", "genre", 4
    )


def test_interrupted_build_preserves_existing_table_and_can_be_retried(
    spark, catalog, database, tmp_path, monkeypatch
):
    original_rows = collect_sorted_rows(catalog.table("title_ratings"))
    (tmp_path / "dumps/title_ratings_csv/more.tsv").write_text(
        "tconst\taveragerating\tnumvotes\ntt1\t\t6\n"
    )

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", fail_write)
        catalog.table("title_ratings")
    assert (
        collect_sorted_rows(spark.table(f"{database}.title_ratings")) == original_rows
    )
    assert_same_rows(catalog.table("title_ratings"), [*original_rows, ("tt1", None, 6)])


def test_does_not_overwrite_managed_table_with_same_name(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(database)
    with pytest.raises(ValueError, match="not an external table"):
        write_table(spark.range(1), database, str(tmp_path), TableLayout("id"))
    assert spark.table(database).count() == 3


@pytest.mark.parametrize(
    ("key", "shuffles"), [("id", False), ("IF(id % 3 = 0, 0, id)", True)]
)
def test_skips_bucketed_scan_when_buckets_are_skewed(
    spark, database, tmp_path, key, shuffles
):
    source_df = spark.range(30_000).selectExpr(
        f"{key} AS key", "sha2(string(id), 256) AS text", "int(id % 2) AS part"
    )
    write_table(
        source_df, database, str(tmp_path / "a table"), TableLayout("key", "part", 16)
    )
    table_df = read_table(spark, database, max_bucket_bytes=1_000)
    assert (
        "Exchange" in get_executed_plan(table_df.groupBy("key").count())
    ) == shuffles
    assert collect_sorted_rows(table_df) == collect_sorted_rows(source_df)


def test_queries_default_to_four_buckets(spark, awkward_dir):
    def count_buckets(**options):
        crew_df = films.title_crew_table(spark, awkward_dir, **options)
        return len({path.rsplit("_", 1)[1] for path in crew_df.inputFiles()})

    assert [count_buckets(), count_buckets(buckets=2), count_buckets()] == [4, 2, 4]


def test_refresh_logs_changes_exactly_once_after_interruption(
    spark, catalog, database, tmp_path, monkeypatch
):
    extra_file = tmp_path / "dumps/title_basics_csv/more.tsv"
    header = "\t".join(DUMPS["title_basics"].columns)
    extra_file.write_text(f"{header}\ntt1\tmovie\tOne\t2023\t\tUpcoming,Drama\n")
    original_count = {
        row.table_name: row.num_rows for row in catalog.build().collect()
    }["title_basics"]
    extra_file.write_text(
        f"{header}\ntt1\tmovie\tOne\t2023\t\tDrama,Drama,Drama\ntt2\tmovie\t\t2024\t\t,\n"
    )
    original_write = VersionedFolder.write

    def fail_change_log_write(versioned_folder, df, tag):
        if versioned_folder.folder.endswith("title_basics") and not tag.endswith(
            "start"
        ):
            raise InterruptedError
        return original_write(versioned_folder, df, tag)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "write", fail_change_log_write)
        catalog.refresh()
    for _ in range(2):
        change_counts = collect_sorted_rows(catalog.refresh())
        assert [row for row in change_counts if any(row[2:5])] == [
            ("title_basics", original_count, 4, 1, 2, original_count + 3)
        ]
        assert len(change_counts) == len(DUMPS)
    expected_changes = [
        ("tt1", "One", "Drama", 2, 1),
        ("tt1", "One", "Upcoming", -1, 1),
        ("tt2", None, None, 2, 1),
    ]
    assert_same_rows(catalog.change_log("title_basics"), expected_changes)
    assert ("genre=Upcoming",) not in collect_sorted_rows(
        spark.sql(f"SHOW PARTITIONS {database}.title_basics")
    )


def test_credit_category_filter_is_pushed_down_to_raw_scan(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    assert "PushedFilters: [In(category" in get_executed_plan(
        films.person_careers(spark, awkward_dir)
    )


def test_bucket_count_scales_with_input_size():
    assert [
        estimate_bucket_count(size_bytes)
        for size_bytes in (0, 4 << 30, 5 << 30, 10 << 40)
    ] == [4, 4, 8, 16_384]


def test_genre_query_prunes_partitions_and_joins_without_shuffle(
    catalog, like_a_cluster
):
    plan = get_executed_plan(
        genres.summarize_rated_genre(
            *catalog.tables("title_basics", "title_ratings"), "Comedy", 4
        )
    )
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(tconst" not in plan
    assert "= Comedy)]" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "GreaterThanOrEqual(averagerating,4.0)" in plan


def test_performer_credits_query_prunes_partitions(spark, awkward_dir):
    plan = get_executed_plan(films.performer_credits_table(spark, awkward_dir))
    assert "IN (actor,actress,self)" in plan.split("PartitionFilters: ")[1]
