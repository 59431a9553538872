"""End-to-end CLI tests, from a raw export to a validated release."""

import shutil
from pathlib import Path

import pytest

from chatledger import cli
from tests.builders import chat, superchat, write_export


@pytest.fixture
def export(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    tables = {
        "raw_chats": [chat()],
        "raw_superchats": [superchat()],
        "raw_channels": [(0, "A", "Alpha")],
    }
    return write_export(
        tmp_path / "export",
        exchange_rates=[("JPY", 1.0)],
        erasure_requests=[(0, "u1")],
        **tables,
    )


def test_monthly_workflow_runs_end_to_end(export, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv(cli.SALT_VARIABLE, "a salt made up for this test")
    folders = [export, str(tmp_path / "dataset")]

    cli.main(["channels", *folders])
    cli.main(
        [
            "extract",
            *folders,
            "--as-of=2022-04-15",
            "--months-back=1",
            "--skip-unfinished",
        ]
    )
    cli.main(
        ["publish", *folders, "--months=2022-*", "--linkable", "--time-unit=minute"]
    )
    cli.main(["reconcile", *folders, "--months=2022-03", "--linkable"])
    cli.main(["package", folders[1], str(tmp_path / "download"), "--linkable"])
    for edition in ("complete", "elements"):
        cli.main(
            ["package", folders[1], str(tmp_path / edition), f"--edition={edition}"]
        )
    cli.main(
        ["publish-files", export, str(tmp_path / "complete"), str(tmp_path / "flat")]
    )
    cli.main(
        [
            "analyze",
            f"{tmp_path}/elements",
            f"{tmp_path}/roster",
            "--agency=Independents",
            "--month=2022-03",
        ]
    )
    previous_release = shutil.copytree(f"{folders[1]}/standard", f"{tmp_path}/earlier")
    cli.main(["erase", *folders, "--linkable", "--time-unit=minute"])
    cli.main(["diff", previous_release, f"{folders[1]}/standard", "--linkable"])

    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|elements|channels|all|1|1|" in output
        and "|standard|superchats|2022-03|1|1|" in output
    )
    assert (
        "|2022-03|1|0|1|1|1|1|1|true|" in output
        and "|chats_2022-03.parquet|1|1|" in output
    )
    assert "|Alpha|0|0|1|1.0|" in output and "|chats|2022-03|1|0|0|1|true|" in output
    assert (tmp_path / "flat" / "standard" / "chats_2022-03.parquet").exists()


def test_streaming_commands_run_end_to_end(export, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv(cli.SALT_VARIABLE, "a salt made up for this test")
    for name in ("raw_chats", "raw_superchats"):
        Path(export, name).mkdir()
        shutil.copy(Path(export, f"{name}.parquet"), Path(export, name))

    cli.main(["ingest", export, str(tmp_path / "dataset")])
    cli.main(["live", export, str(tmp_path / "dataset"), "superchat_stats"])

    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|complete|superchats|2022-03|1|1|" in output
        and "|standard|chats|2022-03|1|1|" in output
    )
    assert "|A|2022-03|1|1|500|500|2|2|JPY|green|" in output


def test_build_exits_without_writing_when_salt_is_missing(
    export, tmp_path, monkeypatch
):
    monkeypatch.delenv(cli.SALT_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.SALT_VARIABLE):
        cli.main(["build", export, str(tmp_path / "dataset")])
    assert not (tmp_path / "dataset").exists()


def test_query_saves_result_as_parquet(spark, export, tmp_path):
    cli.main(["query", export, "event_counts", "--save", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2
