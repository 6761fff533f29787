"""Tests for the CLI commands, in typical workflow order."""

import shlex

import pytest

from farelake.cli import main
from farelake.reports import REPORTS
from farelake.streaming.models import read_enriched
from tests.builders import (
    JANUARY,
    make_fact_df,
    write_source_file,
    trip,
    collect_tuples,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_ingest_downloads_only_months_not_yet_loaded(run, source, tmp_path, caplog):
    command = (
        f"ingest --publisher {source.folder} --warehouse {tmp_path}/tables 2025-01"
    )
    write_source_file(source, JANUARY, [])
    assert "rejected" in run(command)
    corrected_file = write_source_file(source, JANUARY, [trip()])
    assert "|loaded|" in run(command)
    corrected_file.write_text("no longer readable, and not read")
    assert "skipped" in run(command) and "could not fetch" not in caplog.text


def test_rejected_month_loads_after_fetching_corrected_file(run, source, tmp_path):
    for rows, status in (([], "rejected"), ([trip()], "|loaded|")):
        write_source_file(source, JANUARY, rows)
        run(f"fetch --publisher {source.folder} --source {tmp_path}/landing 2025-01")
        assert status in run(
            f"load --source {tmp_path}/landing --warehouse {tmp_path}/tables"
        )


def test_stream_processes_available_data_and_terminates(
    spark, run, warehouse, tmp_path
):
    make_fact_df(spark, [trip()]).write.parquet(f"{tmp_path}/arrivals")
    run(
        f"stream enriched-trips --folder {tmp_path}/arrivals --warehouse {warehouse.root}"
    )
    assert read_enriched(warehouse).count() == 1


def test_strict_load_fails_on_missing_file(run, source, tmp_path):
    command = f"load --source {source.folder} --warehouse {tmp_path}/tables 2025-01"
    assert "unavailable" in run(command)
    with pytest.raises(ExceptionGroup):
        run(f"{command} --strict")


def test_invalid_month_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["validate", "--source", "anywhere", "2025-13"])
    assert "2025-13" in capsys.readouterr().err


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and report.__doc__ in help_text
        for name, report in REPORTS.items()
    )
