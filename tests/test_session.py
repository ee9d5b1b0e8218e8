"""Session helpers and partition-pruned reads."""

import os

from lossledger.plans import loads, registry
from lossledger.session import checkpoint_root, scratch_path, spread_for_cpu
from tests.conftest import tables_dir


def test_spread_only_when_partitions_are_few(spark):
    one = spark.range(100).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    assert spread_for_cpu(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread_for_cpu(many) is many


def test_scratch_paths_are_fresh_and_below_the_checkpoint_root(spark):
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_registry_reader_prunes_provinces(spark, scratch_dir):
    table = os.path.join(scratch_dir, "reg")
    registry.run_registry_load(spark, tables_dir("sf0.01"), table)
    all_rows = loads.read_registry_table(spark, table)
    provinces = sorted(r[0] for r in all_rows.select("province").distinct().collect())
    one = loads.read_registry_table(spark, table, provinces=[provinces[0]])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "province" in plan
    assert {r[0] for r in one.select("province").distinct().collect()} == {provinces[0]}
    rest = loads.read_registry_table(spark, table, exclude=[provinces[0]])
    assert one.count() + rest.count() == all_rows.count()


def test_command_line_runs_a_job(spark, scratch_dir):
    from lossledger.__main__ import main
    out = os.path.join(scratch_dir, "cli")
    assert main(["event_details", tables_dir("sf0.001"), out, "--param", "limit=7",
                 "--param", "year=2019"]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) <= 7 and all(r["year"] == 2019 for r in rows)
