"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from brewlake import cli
from brewlake.categories import CLEANING, MESSAGE
from brewlake.operators.forecasts import NEXT_CLEANING
from brewlake.plans import bronze
from brewlake.queries import sql
from tests.support import file_name


@pytest.fixture
def run(spark, lake):
    def run_cli(*args, now="2023-02-20T01:00:00"):
        return cli.main(["--lake", lake.root, "--now", now, *map(str, args)], spark)

    return run_cli


def test_dry_runs_list_every_file(spark, lake, tmp_path, run, capsys):
    share_dir = tmp_path / "share"
    share_dir.mkdir()
    for hour in range(1, 24):
        for minute in (0, 30):
            name = file_name(MESSAGE, f"2023-02-20_{hour:02}_{minute:02}_00")
            (share_dir / name).write_text("number")
    assert run("ingest", share_dir, now="2023-02-21T00:00:00") == 0
    assert run("clean", "--dry-run", "--output", tmp_path / "plan") == 0
    assert spark.read.parquet(str(tmp_path / "plan")).count() == 46
    assert run("scan", share_dir, "--dry-run") == 0
    assert capsys.readouterr().out.count('"action":"clean"') == 46


def test_named_query(spark, lake, tables, tmp_path, run):
    assert run("query", "bronze_ingest", tables, "--output", tmp_path / "copies") == 0
    output_df = spark.read.parquet(str(tmp_path / "copies"))
    assert output_df.count() == lake.read(bronze.FILES).count() > 0
