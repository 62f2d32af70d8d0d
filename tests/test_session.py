from marquee.session import recommended_conf, scale_conf


def test_scale_conf_grows_with_input():
    small = scale_conf(10 * 1024**3, total_cores=8)
    big = scale_conf(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 20
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (512 * 1024**2)
    assert recommended_conf()["spark.sql.adaptive.enabled"] == "true"
