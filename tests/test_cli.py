from tillroll.cli import main


def test_run_writes_the_result(spark, sf_small, tmp_path):
    out = tmp_path / "out"
    assert main(["run", "total_revenue", sf_small, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 1
