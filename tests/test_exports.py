"""Tests for record numbering in ordered exports."""

from riskgrove.sources.exports import read_export


def test_record_numbers_are_stable_when_cluster_size_changes(
    spark, tmp_path, configure
):
    df = spark.range(1, 601, numPartitions=6).selectExpr("string(id) AS nameOrig")
    df.write.csv(str(tmp_path / "export"), header=True)
    # Spark packs files into as many partitions as it has cores, so losing executors changes the partitioning.
    configure({"spark.sql.files.minPartitionNum": "6"})
    numbered_df = read_export(spark, str(tmp_path / "export"), df.schema)
    configure({"spark.sql.files.minPartitionNum": "2"})
    assert sorted(numbered_df.collect()) == [
        (record_no, str(record_no)) for record_no in range(1, 601)
    ]
