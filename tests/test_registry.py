"""Registering devices: sequential ids, idempotent seeding and column defaults."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.registry import apply_defaults, device_key_violations, install_time_default, number_rows
from fleetlens.plans import registry
from fleetlens.sources.inputs import TableSet
from fleetlens.sources.tables import read_devices
from fleetlens.workspace import new_work_dir, session_conf

UTC = timezone.utc


def import_registry(spark, t):
    path = f"{new_work_dir(spark, 'test-registry')}/devices"
    t.devices().write.parquet(path)
    return path


def test_register_numbers_valid_requests_in_request_order(spark, medium_dir):
    t = TableSet(spark, medium_dir)
    path = import_registry(spark, t)
    m = t.devices().agg(F.max("device_id")).first()[0]
    out = registry.register_requests(path, t.signups(), f"{path}-rejected").collect()
    valid = (
        t.signups()
        .where("device_name IS NOT NULL AND device_type IS NOT NULL AND location IS NOT NULL AND installed_at IS NOT NULL")
        .orderBy("requested_at", "request_id")
        .select("request_id")
        .collect()
    )
    got = sorted(out, key=lambda r: r["device_id"])
    assert [r["request_id"] for r in got] == [r["request_id"] for r in valid]
    assert [r["device_id"] for r in got] == list(range(m + 1, m + 1 + len(valid)))
    assert read_devices(spark, path).count() == t.devices().count() + len(valid)


def test_number_rows_is_consecutive_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    settings = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_conf(spark, settings):
        rows = number_rows(df, ["k"], 101, "n").collect()
    assert sorted((r["k"], r["n"]) for r in rows) == [(k, 101 + k) for k in range(5000)]


def test_seeding_twice_adds_nothing_the_second_time(spark, medium_dir):
    t = TableSet(spark, medium_dir)
    path = import_registry(spark, t)
    first = registry.seed_registry(path, t.signups()).count()
    second = registry.seed_registry(path, t.signups()).count()
    assert first == second
    assert first > t.devices().count()
    names = read_devices(spark, path).groupBy("device_name").count()
    registered_names = t.devices().select("device_name").distinct()
    new_names = names.join(registered_names, "device_name", "left_anti")
    assert new_names.where("count > 1").count() == 0


def test_defaults_fill_only_omitted_columns(spark, small_dir):
    signups = TableSet(spark, small_dir).signups()
    as_of = datetime(2026, 3, 2, 12, 30, tzinfo=UTC)
    filled = apply_defaults(signups.drop("installed_at"), install_time_default(as_of))
    assert filled.where(F.col("installed_at") != F.lit(as_of)).count() == 0
    kept = apply_defaults(signups, install_time_default(as_of))
    assert kept.where("installed_at IS NULL").count() == signups.where("installed_at IS NULL").count()
    assert kept.schema == schemas.SIGNUPS


def test_device_ids_must_stay_unique(spark):
    stored = spark.createDataFrame([(1,), (2,), (3,)], "device_id long")
    incoming = spark.createDataFrame([(2,), (7,), (7,), (8,)], "device_id long")
    found = {tuple(r) for r in device_key_violations(stored, incoming).collect()}
    assert found == {(2, 1, 1), (7, 0, 2)}
