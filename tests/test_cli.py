"""Tests for the command-line interface."""

import pytest

from spokehouse.cli import main
from spokehouse.workspace import create_scratch_database
from tests.support import column


def test_list_shows_jobs_with_their_parameters(capsys):
    main(["list"])
    assert (
        "mask_by_tag [role=DEVELOPER]\n    Read trips as a role sees"
        in capsys.readouterr().out
    )


def test_run_accepts_parameters_and_writes_output(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data", awkward_data, "--set", "station=7", "--output", output_path]
    main(["run", "trips_from_station", *options])
    assert set(column(spark.read.parquet(output_path), "start_station_id")) == {"7"}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "no job named no_such_job"),
        (["preview_trips", "--set", "size=5"], "has no parameter size; it has rows"),
        (["preview_trips", "--set", "rows=many"], "rows must be a whole number"),
    ],
)
def test_run_reports_invalid_arguments(capsys, awkward_data, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", awkward_data])
    assert message in capsys.readouterr().err


def test_check_reports_location_of_invalid_record(spark, capsys, tmp_path):
    (tmp_path / "trips.csv").write_text("1\n\n2,yesterday\n")
    main(["check", f"--stage={tmp_path}"])
    assert "trips.csv|      3|   starttime|2,yesterday|" in capsys.readouterr().out


def test_load_prints_summary(spark, capsys, tmp_path):
    stage_dir = tmp_path / "stage"
    database = create_scratch_database(spark, "test")
    stage_dir.mkdir()
    (stage_dir / "trips.csv").write_text("1,2024-02-09 08:00:00,,4321\n")
    main(
        [
            "load",
            f"--stage={stage_dir}",
            f"--output={tmp_path / 'out'}",
            f"--database={database}",
        ]
    )
    stdout = capsys.readouterr().out
    assert "|2024-02-01 00:00:00|          4321|" in stdout
    assert "1 loaded, 0 skipped" in stdout


@pytest.mark.parametrize(
    "arguments",
    [
        ["check", "--stage"],
        ["run", "monthly_summary", "--data"],
        ["run", "trip_count", "--data"],
    ],
)
def test_missing_directory_exits_with_error(spark, capsys, tmp_path, arguments):
    with pytest.raises(SystemExit):
        main([*arguments, str(tmp_path / "typo")])
    assert "does not exist" in capsys.readouterr().err
    assert not (tmp_path / "typo").exists()


def test_ingest_reports_file_status_before_and_after_loading(spark, capsys, tmp_path):
    stage_dir = tmp_path / "stage"
    database = create_scratch_database(spark, "test")
    stage_dir.mkdir()
    (stage_dir / "signups.csv").write_text("id\n007\n")
    command = [
        "ingest",
        f"--stage={stage_dir}",
        f"--output={tmp_path}/out",
        f"--database={database}",
    ]
    main([*command, "--status"])
    assert "|pending|         1|" in capsys.readouterr().out
    main(command)
    assert "| loaded|         1|" in capsys.readouterr().out
    assert column(spark.table(f"{database}.contacts"), "id") == ["007"]
