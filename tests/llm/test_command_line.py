"""Tests for the corpus report CLI."""

from contextlib import nullcontext

import pytest

from foldfit.llm import __main__ as command_line
from tests.compare import new_work_folders


def test_writes_report_cleans_up_and_rejects_overwrite(
    spark, typical, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: nullcontext(spark))
    monkeypatch.setattr(
        "sys.argv", ["llm", "quality_verdicts", typical.folder, f"{tmp_path}/out"]
    )
    with new_work_folders(spark) as leftover_paths:
        command_line.main()
    assert not leftover_paths
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        typical.dicts("documents")
    )
    with pytest.raises(FileExistsError):
        command_line.main()


def test_help(capsys, monkeypatch):
    monkeypatch.setattr("sys.argv", ["llm", "--help"])
    with pytest.raises(SystemExit, match="0"):
        command_line.main()
    assert "source_mix" in capsys.readouterr().out
