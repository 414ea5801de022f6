"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

from shelfledger.cli import BATCH_JOBS, STREAM_JOBS, main
from shelfledger.sources.tables import INVENTORY_EVENTS
from tests.support import make_event, rows, write


@pytest.mark.parametrize("command", [*BATCH_JOBS, *STREAM_JOBS])
def test_help_prints_usage_for_every_command(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: shelfledger {command}" in capsys.readouterr().out


def test_batch_job_accepts_typed_option(spark, tmp_path, capsys):
    log_path = write(
        tmp_path / "log", [make_event(1, quantity=4711), make_event(2, quantity=1)]
    )
    output_args = (
        f"--levels-path={tmp_path}/levels",
        f"--rejects-path={tmp_path}/rejects",
    )
    main(
        [
            "apply-new-events",
            f"--events-path={log_path}",
            *output_args,
            "--through-seq=1",
            "--show",
        ],
        spark,
    )

    assert "4711" in capsys.readouterr().out


def test_streaming_job_processes_backlog_and_state_exports_from_another_process(
    spark, tmp_path
):
    write(
        tmp_path / "events" / "1.parquet",
        [
            make_event(1, "SALE", 9),
            make_event(2, "RESERVATION", 2),
            make_event(3, quantity=4),
        ],
    )
    path_args = (
        f"--{name}-path={tmp_path}/{name}"
        for name in ("events", "rejects", "state", "progress")
    )
    main(
        ["event-stock-service", f"--levels-output={tmp_path}/levels", *path_args], spark
    )
    assert len(list(tmp_path.glob("progress/*.json"))) == 2

    export_args = [
        "export-state",
        f"--state-path={tmp_path}/state",
        f"--output-path={tmp_path}/out",
    ]
    subprocess.run(
        [sys.executable, "-m", "shelfledger", *export_args],
        cwd=Path(__file__).parent.parent,
        check=True,
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out"), "on_hand", "reserved", "version"
    ) == [(4, 2, 3)]


def test_query_command_runs_named_query(spark, tmp_path):
    write(INVENTORY_EVENTS.path(tmp_path), [make_event(1, quantity=3)])
    main(
        [
            "query",
            "--name=available_to_sell",
            f"--data-dir={tmp_path}",
            f"--output-path={tmp_path}/out",
        ],
        spark,
    )

    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [("A:L", "A", "L", 3)]
