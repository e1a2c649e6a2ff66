import os

from quayside.__main__ import main, reports


def test_lists_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "elite_top_category" in names and "csv_folder_load" in names
    assert set(names) == set(reports())


def test_runs_a_report(spark, tmp_path, sf0001):
    out = str(tmp_path / "weekday")
    assert main(["run", "weekday_true_average", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 7
    assert main(["run", "no_such_report", sf0001, out]) == 2
