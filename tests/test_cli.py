import pytest

from tests.building import collect_sorted, write_rows
from thermolake import cli
from thermolake.batch_jobs import AlertFeed
from thermolake.folders import Folder
from thermolake.sources.tables import READINGS


def test_stream_command_chains_jobs_from_text_files(
    spark, tmp_path, text_files, capsys
):
    lines_dir = str(tmp_path / "lines")
    minima_dir = str(tmp_path / "minima")
    cli.main(
        ["stream", "number-lines", str(text_files), lines_dir, f"{lines_dir}-progress"]
    )
    paths = [f"{lines_dir}/lines/batch=*", minima_dir, f"{minima_dir}-progress"]
    cli.main(
        ["stream", "rolling-minimum", *paths, "--prefix", "s", "--final", "--show"]
    )

    assert "coldest_epoch_s" in capsys.readouterr().out
    assert collect_sorted(spark.read.parquet(f"{minima_dir}/minima").drop("batch")) == [
        (1, "s1", 2.5, 1, 1),
        (4, "s1", 2.5, 1, 3),
    ]


def test_batch_command_passes_options_to_job(spark, tmp_path):
    source = tmp_path / "readings.parquet"
    output = str(tmp_path / "feed")
    write_rows(source, READINGS.schema, [(1, "a", 0, 5.0, 0), (2, "a", 1, 2.0, 0)])
    cli.main(
        [
            "batch",
            "alert-feed",
            str(source),
            output,
            "--threshold",
            "2.5",
            "--silence-s",
            "9",
        ]
    )
    alerts_df = AlertFeed(Folder(spark, output)).result()
    assert collect_sorted(alerts_df) == [("jump", 2, "a", 1), ("silence", 2, "a", 10)]


def test_plan_command_writes_result(spark, tmp_path, text_files):
    cli.main(
        ["plan", "char_count", str(text_files), "--output", str(tmp_path / "counts")]
    )
    assert ("\t", 7) in collect_sorted(spark.read.parquet(str(tmp_path / "counts")))


@pytest.mark.parametrize(
    ("command", "names"),
    [
        ("plan", cli.all_plans),
        ("batch", cli.all_batch_jobs),
        ("stream", cli.all_stream_jobs),
    ],
)
def test_help_lists_all_plans_and_jobs(capsys, command, names):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert set(names()) <= set(capsys.readouterr().out.split())
