"""End-to-end CLI tests in which each job consumes the previous job's output."""

import pytest

from tests import awkward
from tests.support import collect_sorted_rows
from triptych.cli import main
from triptych.plans import films
from triptych.plans.tables import read_table
from triptych.sources.versions import read_published
from triptych.streaming.posts import ViewScoring


@pytest.fixture
def run(spark):
    def run_command(*args, **options):
        flags = [
            token
            for name, value in options.items()
            for token in ("--" + name.replace("_", "-"), str(value))
        ]
        main([*args, *flags], spark)

    return run_command


def test_query_accepts_parameters_and_saves_result(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "rated-genre-summary",
        data_dir=awkward_dir,
        genre="Drama",
        min_rating=2.5,
        save_to=tmp_path,
    )
    expected = collect_sorted_rows(
        films.rated_genre_summary(spark, awkward_dir, "Drama", 2.5)
    )
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == expected != []


def test_query_accepts_list_parameter(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "retrieval-accuracy",
        "--ns",
        "2",
        "3",
        "9",
        data_dir=awkward_dir,
        save_to=tmp_path,
    )
    assert collect_sorted_rows(read_published(spark, str(tmp_path)).select("n")) == [
        (2,),
        (3,),
        (9,),
    ]


def test_missing_required_option_exits_with_error(run, capsys):
    with pytest.raises(SystemExit):
        run("build-catalog", dumps="somewhere")
    assert "--output" in capsys.readouterr().err


def test_film_jobs(run, tmp_path, capsys):
    awkward.write_dumps(tmp_path / "dumps")
    run("check-dumps", dumps=tmp_path / "dumps", output=tmp_path / "quarantine")
    run(
        "build-catalog",
        dumps=tmp_path / "dumps",
        output=tmp_path / "tables",
        database="from_cli",
        buckets=2,
    )
    stdout = capsys.readouterr().out
    assert "credit_repeated" in stdout and "title_principals" in stdout


def test_post_jobs(spark, run, awkward_dir, tmp_path):
    input_dirs = {option: tmp_path / option for option in ("train", "test", "channels")}
    for input_dir, table_name in zip(
        input_dirs.values(), ("posts_train", "posts_test", "channels")
    ):
        read_table(spark, awkward_dir, table_name).write.orc(str(input_dir))
    detector_dir = tmp_path / "detector"
    batch_output_dir = tmp_path / "first"
    run(
        "fit-language",
        documents=f"{awkward_dir}/documents.parquet",
        output=detector_dir,
    )
    run("predict-views", **input_dirs, detector=detector_dir, output=batch_output_dir)
    run(
        "score-views",
        **input_dirs,
        detector=detector_dir,
        model=batch_output_dir / "model",
        output=tmp_path / "again",
    )
    rescored_df = read_published(spark, str(tmp_path / "again")).select(
        "id", "prediction"
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        read_published(spark, str(batch_output_dir / "predictions"))
    )

    stream_input_dir = tmp_path / "inbox"
    stream_output_dir = tmp_path / "live"
    spark.read.orc(str(input_dirs.pop("test"))).write.parquet(str(stream_input_dir))
    run(
        "stream-scores",
        **input_dirs,
        inbox=stream_input_dir,
        detector=detector_dir,
        model=batch_output_dir / "model",
        output=stream_output_dir,
    )
    assert collect_sorted_rows(
        ViewScoring(spark, str(stream_output_dir)).read()
    ) == collect_sorted_rows(rescored_df)


def test_image_jobs(spark, run, tmp_path):
    awkward.write_image_dataset(tmp_path / "collection", has_ids=False)
    run("embed-images", collection=tmp_path / "collection", output=tmp_path / "frozen")
    run(
        "finetune",
        vectors=tmp_path / "frozen/vectors",
        output=tmp_path / "run",
        epochs=1,
        batches_per_step=1,
    )
    run(
        "project",
        vectors=tmp_path / "frozen/vectors",
        weights=tmp_path / "run/best",
        output=tmp_path / "tuned",
    )
    projected_df = read_published(spark, str(tmp_path / "tuned"))
    assert collect_sorted_rows(
        projected_df.selectExpr("size(embedding)").distinct()
    ) == [(512,)]
