"""The shared working folder follows the session's checkpoint setting."""

from __future__ import annotations

import os

from compare import plan_text
from snapreport.operators.components import component_roots
from snapreport.session import fresh_dir, materialize, work_root


def test_work_root_is_the_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_root(spark) == configured.rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/")) and not os.path.exists(a)


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    kept = materialize(df)
    assert sorted(r.v for r in kept.collect()) == list(range(0, 20, 2))
    plan = plan_text(kept)
    assert "Scan ExistingRDD" in plan and "Range" not in plan


def test_a_small_result_goes_to_few_files(spark):
    df, cores = spark.range(0, 1000, 1, 200), spark.sparkContext.defaultParallelism
    assert materialize(df).rdd.getNumPartitions() == 200
    few = materialize(df, at_most=1000)
    assert few.rdd.getNumPartitions() == min(cores, 200) and few.count() == 1000
    assert materialize(df, at_most=10**9).rdd.getNumPartitions() == 200


def test_components_of_few_links_go_to_few_files(spark):
    # Made up: a chain, which takes several rounds.
    links = spark.range(50).selectExpr("id AS a", "id + 1 AS b")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        roots = component_roots(links)
        assert {r["b"] for r in roots.collect()} == {0} and roots.count() == 50
        assert roots.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
