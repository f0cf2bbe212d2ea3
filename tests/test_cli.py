"""The command line lists every catalog job and runs one into a folder."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import rows_of
from tillroll import catalog
from tillroll.__main__ import main, runnable


def test_lists_every_catalog_job(capsys):
    assert main(["list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "store_leaderboard" in names and "ingest_order_items" in names
    assert set(names) == set(runnable())


def test_runs_a_report_into_parquet(spark, sf0001, workdir):
    out = f"{workdir}/stores"
    assert main(["store_leaderboard", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1


def test_options_change_a_reports_date_and_limit(spark, sf0001, workdir):
    out = f"{workdir}/buyers"
    settings = ["--set", "as_of=2025-06-30", "--set", "limit=7", "--set", "recent_is_high=true"]
    assert main(["rfm_customers", sf0001, "--out", out, *settings]) == 0
    direct = catalog.rfm_customers(spark, sf0001, dt.date(2025, 6, 30), 7, True)
    assert direct.count() == 7 and rows_of(spark.read.parquet(out)) == rows_of(direct)


@pytest.mark.parametrize("setting", ["limit", "limit=many", "colour=red", "recent_is_high=1"])
def test_unknown_or_malformed_options_are_refused(setting, sf0001):
    with pytest.raises(SystemExit):
        main(["rfm_customers", sf0001, "--set", setting])
