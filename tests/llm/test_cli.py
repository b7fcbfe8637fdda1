"""Tests for the command-line interface of the corpus jobs."""

import pytest

from hailgrid.llm import cli


def test_job_writes_output(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(["chat_windows", sample_data, f"{tmp_path}/windows"])
    output_ids = spark.read.parquet(f"{tmp_path}/windows").select("conv_id").distinct()
    input_ids = (
        spark.read.parquet(f"{sample_data}/conversations.parquet")
        .select("conv_id")
        .distinct()
    )
    assert output_ids.count() == input_ids.count() > 0


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        all(job.__name__ in help_text for job in cli.JOBS)
        and "90% similarity" in help_text
    )
