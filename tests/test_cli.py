"""End-to-end tests for the CLI commands."""

import pytest

from lotledger.cli import main
from lotledger.sources.inputs import input_path


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_build_without_csv_exits_with_status_one(run, tmp_path):
    assert "no CSV" in run("build", tmp_path, tmp_path / "out", status=1)
    assert list(tmp_path.iterdir()) == []


def test_missing_warehouse_reports_error(run, tmp_path):
    assert "PATH_NOT_FOUND" in run("sql", tmp_path / "absent", status=1)


def test_audit_lists_only_files_with_a_defect(run, tmp_path):
    for name in ("good_20240301_080000.csv", "manual.csv"):
        (tmp_path / name).write_text("plate_number\n7\n")
    report = run("audit", tmp_path)
    assert "no_stamp" in report and "good" not in report


def test_pipeline_runs_end_to_end(spark, run, usual_dir, tmp_path):
    archive, landing, warehouse = (
        tmp_path / name for name in ("archive", "landing", "warehouse")
    )
    run("archive", input_path(usual_dir, "saved_pages"), archive)
    report = run("daily", archive, landing, warehouse)
    assert f"files_written: {len(list(landing.glob('*/*.csv')))}\n" in report
    history = spark.read.parquet(str(warehouse / "snapshots")).collect()
    assert f"rows_count: {len(history)}\n" in report

    output = run("sql", warehouse, "SELECT plate_number FROM snapshots", "--show", 1)
    assert (
        "source: stored table" in output
        and f"{len(history)} rows of (plate_number)" in output
    )
    assert "UNRESOLVED_COLUMN" in run("sql", warehouse, "SELECT nothing", status=1)
    run("dashboard", warehouse, tmp_path / "panels")
    assert len(list((tmp_path / "panels").iterdir())) == 4
    run("export", warehouse, tmp_path / "export", "--single-file")
    assert len(list((tmp_path / "export").glob("*.csv"))) == 1
    assert "days_refreshed" in run(
        "load", input_path(usual_dir, "raw_listings"), warehouse
    )


def test_commands_on_staged_records_and_merged_exports(
    spark, run, awkward_dir, tmp_path
):
    raw_path = input_path(awkward_dir, "raw_listings")
    assert "no_valid_stamp" in run(
        "clean", raw_path, tmp_path / "a", "--correct", "end_dates"
    )
    run("compact", tmp_path / "a", "2024-04-01")
    assert "end_date" in spark.read.parquet(str(tmp_path / "a")).columns
    assert "duplicate: " in run("quarantine", raw_path, tmp_path / "b")
    assert "no valid stamp" in run(
        "quarantine", raw_path, tmp_path / "b", "--strict", status=1
    )
    assert "incomplete" in run(
        "restore", input_path(awkward_dir, "merged_exports"), tmp_path / "c"
    )


def test_named_query_can_be_saved(spark, run, usual_dir, tmp_path):
    run("query", usual_dir, "top_final_prices", "--save", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 120
