"""The command-line runner."""

from tidewater.__main__ import main


def test_runner_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "pivot")
    main(["regions.pivot_sum", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[0] == "Region" and written.count() > 0


def test_runner_shows_rows(spark, sf001, capsys):
    main(["bills.date_bounds", sf001, "--rows", "2"])
    assert "first_date" in capsys.readouterr().out
