"""Where jobs put their files: the configured output folder, else the checkpoint folder."""

from tillroll.session import OUTPUT_DIR_CONF, fresh_dir, shared_dir


def test_output_folder_setting_wins(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert shared_dir(spark) == str(tmp_path)
        a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
        assert a != b and a.startswith(f"{tmp_path}/tillroll/x/")
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


def test_falls_back_to_the_checkpoint_folder(spark):
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint is None or shared_dir(spark) == checkpoint.rstrip("/")
