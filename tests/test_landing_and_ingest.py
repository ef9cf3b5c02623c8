"""Landing JSON round trips, bronze reads, archive, audit, event log and the extract run."""

import gzip
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from marketlake.plans.ingest import archive_path, audit_path, events_path, ingest, landing_path
from marketlake.sources.audit import AUDIT_SCHEMA, latest_watermarks, read_audit, read_events
from marketlake.sources.landing import archive_batches, batch_stamp, land, read_archive, read_bronze
from marketlake.sources.manifest import MANIFEST_SCHEMA, accepted_loads, read_manifest, validate_manifest
from marketlake.sources.tables import latest_version

SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("n", LongType()),
        StructField("note", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)
UTC = timezone.utc


def fresh():
    return tempfile.mkdtemp(prefix="marketlake-test-")


def _utc(ts):
    return None if ts is None else (ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC))


def test_landed_and_archived_files_take_less_room_than_the_text_they_hold(spark, tmp_path):
    rows = spark.range(2000).select(F.concat(F.lit("order"), "id").alias("order_id"), F.timestamp_seconds(F.lit(1)).alias("landed_at")).coalesce(1)
    text = sum(len(f'{{"order_id":"order{i}"}}\n') for i in range(2000))
    land(rows.drop("landed_at"), str(tmp_path / "landing"))
    archive_batches(rows, str(tmp_path / "archive"))
    for folder in ("landing", "archive"):
        assert 0 < sum(f.stat().st_size for f in (tmp_path / folder).rglob("part-*.json*")) < text / 3
    assert read_bronze(spark, str(tmp_path / "landing"), rows.drop("landed_at").schema).count() == 2000


def test_archiving_packs_files_at_the_fastest_level(spark, tmp_path):
    made_up = spark.range(5000).select(F.sha2((F.col("id") % 900).cast("string"), 256).alias("k"), F.timestamp_seconds(F.lit(1)).alias("landed_at"))
    archive_batches(made_up.coalesce(1), str(tmp_path))
    (packed,) = [f.read_bytes() for f in tmp_path.rglob("part-*.json.gz")]
    text = gzip.decompress(packed)
    fast, small = (len(gzip.compress(text, level)) for level in (1, 6))
    assert abs(len(packed) - fast) < abs(len(packed) - small)


def test_json_round_trip_is_lossless(spark):
    # Made-up rows for the test: text with accents, emoji, line breaks, edge spaces.
    rows = [
        ("a", 1, "não chegou 😡\nlinha 2\r\nfim", datetime(2024, 5, 1, 10, 0, 0, 123456, tzinfo=UTC)),
        ("b", None, "  padded  ", datetime(2024, 5, 1, 10, 0, 0, 1, tzinfo=UTC)),
        ("c", 3, None, None),
        ("c", 3, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = fresh() + "/landing"
    written = land(df, path)
    assert written["record_count"] == 5
    back = read_bronze(spark, path, SCHEMA).collect()
    got = sorted([(r.id, r.n, r.note, _utc(r.updated_at)) for r in back], key=str)
    assert got == sorted(rows, key=str)
    # A second landing replaces the folder's content.
    land(df.limit(1), path)
    assert read_bronze(spark, path, SCHEMA).count() == 1


def test_bronze_read_fails_on_malformed_record(spark):
    # Deliberately malformed input, made up for the test: a wrong type, then broken JSON.
    for line in ('{"id": "b", "n": "not a number"}', '{"id": "c", "n": 1'):
        path = fresh() + "/landing"
        land(spark.createDataFrame([("a", 1, "x", None)], SCHEMA), path)
        _, current = latest_version(spark, path)
        with open(current.removeprefix("file:") + "/extra.json", "w") as fh:
            fh.write(line + "\n")
        with pytest.raises(Exception):
            read_bronze(spark, path, SCHEMA).collect()


def test_bronze_ignores_other_files_and_reads_empty_folder(spark):
    path = fresh() + "/landing"
    land(spark.createDataFrame([("a", 1, "x", None)], SCHEMA), path)
    _, current = latest_version(spark, path)
    with open(current.removeprefix("file:") + "/notes.txt", "w") as fh:
        fh.write("not json\n")
    assert read_bronze(spark, path, SCHEMA).count() == 1
    empty = fresh() + "/empty"
    land(spark.createDataFrame([], SCHEMA), empty)
    assert read_bronze(spark, empty, SCHEMA).count() == 0


def test_archive_keeps_batches_apart_and_replaces_on_rearchive(spark):
    s = StructType(SCHEMA.fields + [StructField("landed_at", TimestampType())])
    t1 = datetime(2024, 1, 2, 5, 0, tzinfo=UTC)
    t2 = datetime(2024, 1, 2, 17, 30, tzinfo=UTC)
    soon = t2.replace(microsecond=40)
    df = spark.createDataFrame(
        [("a", 1, "x", None, t1), ("a", 1, "x", None, t1), ("b", 2, None, None, t2), ("d", 4, None, None, soon)], s
    )
    path = fresh() + "/archive"
    archive_batches(df, path)

    def archived():
        rows = read_archive(spark, path, SCHEMA).withColumn("stamp", batch_stamp(F.col("batch_id"))).collect()
        assert {str(r.archive_date) for r in rows} == {"2024-01-02"}
        return sorted((r.id, r.batch_id, _utc(r.stamp)) for r in rows)

    later = [("b", "20240102173000", t2), ("d", "20240102173000000040", soon)]
    assert archived() == [("a", "20240102050000", t1)] * 2 + later
    archive_batches(spark.createDataFrame([("c", 3, "corrected", None, t1)], s), path)
    assert archived() == later[:1] + [("c", "20240102050000", t1)] + later[1:]
    archive_batches(df.limit(0), path)
    assert len(archived()) == 3


def test_latest_watermarks(spark):
    manifest = spark.createDataFrame([("t1",), ("t2",), (None,)], "tablename string")
    audit = spark.createDataFrame(
        [
            ("t1", "incremental", 5, datetime(2024, 1, 1, tzinfo=UTC), "success", datetime(2023, 12, 31, tzinfo=UTC)),
            ("t1", "incremental", None, datetime(2024, 1, 2, tzinfo=UTC), "failed", None),
            ("T1", "incremental", 5, datetime(2024, 1, 3, tzinfo=UTC), "success", datetime(2024, 1, 3, tzinfo=UTC)),
        ],
        AUDIT_SCHEMA,
    )
    got = {r.tablename: (_utc(r.load_watermark), _utc(r.high_watermark)) for r in latest_watermarks(manifest, audit).collect()}
    never = datetime(1900, 1, 1, tzinfo=UTC)
    assert got == {"t1": (datetime(2024, 1, 1, tzinfo=UTC), datetime(2023, 12, 31, tzinfo=UTC)), "t2": (never, never)}


def manifest_df(spark, rows):
    return spark.createDataFrame([tuple([None, None] + list(r) + ["x"]) for r in rows], MANIFEST_SCHEMA)


def test_manifest_validation(spark):
    m = manifest_df(
        spark,
        [
            ("a", "Incremental", "updated_at", "1"),
            ("b", "FULL LOAD", None, "1"),
            ("c", "snapshot", None, "1"),
            ("d", " Incremental ", "updated_at", "1"),
            ("e", "Incremental", None, "1"),
            ("f", "Incremental", "updated_at", "0"),
            ("g", "Incremental", "updated_at", "true"),
            ("h", "Incremental", "updated_at", None),
        ],
    )
    got = {r.tablename: (r.active, r.load_kind, r.accepted, r.reason is None) for r in validate_manifest(m).collect()}
    assert got == {
        "a": (True, "incremental", True, True),
        "b": (True, "full", True, True),
        "c": (True, None, False, False),
        "d": (True, None, False, False),
        "e": (True, "incremental", False, False),
        "f": (False, "incremental", False, False),
        "g": (False, "incremental", False, False),
        "h": (False, "incremental", False, False),
    }


def test_extract_run_watermarks_failures_and_restart(spark):
    w = datetime(2024, 6, 1, tzinfo=UTC)
    now = datetime(2024, 6, 2, 5, 0, tzinfo=UTC)
    src = spark.createDataFrame(
        [
            ("below", 1, None, datetime(2024, 5, 1, tzinfo=UTC)),
            ("equal", 2, None, w),
            ("above", 3, None, datetime(2024, 6, 1, 12, tzinfo=UTC)),
            ("null", 4, None, None),
        ],
        SCHEMA,
    )
    prior = spark.createDataFrame([("inc", "incremental", 9, datetime(2024, 6, 1, 5, tzinfo=UTC), "success", w)], AUDIT_SCHEMA)
    manifest = manifest_df(
        spark,
        [("inc", "Incremental", "updated_at", "1"), ("full", "Full Load", None, "1"), ("broken", "Incremental", "updated_at", "1")],
    )

    def source(name):
        if name == "broken":
            raise RuntimeError("source unavailable")
        return src

    lake = fresh() + "/lake"
    first = ingest(spark, manifest, source, lake, now, prior_audit=prior, tables={"inc"})
    assert first.failed == []
    result = ingest(spark, manifest, source, lake, now, prior_audit=prior)
    got = {r.tablename: (r.record_count, _utc(r.high_watermark), r.status) for r in result.audit.collect()}
    assert got == {"full": (4, None, "success"), "broken": (None, None, "failed")}
    assert result.failed == ["broken"]
    audit = {r.tablename: (r.record_count, _utc(r.high_watermark), r.status) for r in read_audit(spark, audit_path(lake)).collect()}
    assert audit["inc"] == (1, datetime(2024, 6, 1, 12, tzinfo=UTC), "success")
    assert [r.id for r in read_bronze(spark, landing_path(lake, "inc"), SCHEMA).collect()] == ["above"]
    assert read_events(spark, events_path(lake)).count() == 3


def test_empty_incremental_batch_keeps_watermark(spark):
    w = datetime(2024, 6, 1, tzinfo=UTC)
    src = spark.createDataFrame([("old", 1, None, datetime(2024, 5, 1, tzinfo=UTC))], SCHEMA)
    prior = spark.createDataFrame([("inc", "incremental", 1, w, "success", w)], AUDIT_SCHEMA)
    manifest = manifest_df(spark, [("inc", "incremental", "updated_at", "1")])
    result = ingest(spark, manifest, lambda _: src, fresh() + "/lake", datetime(2024, 6, 2, tzinfo=UTC), prior_audit=prior)
    (row,) = result.audit.collect()
    assert (row.record_count, _utc(row.high_watermark), row.status) == (0, w, "success")


def test_manifest_file_and_tables_listed_twice(spark):
    path = fresh() + "/manifest.csv"
    with open(path, "w") as fh:
        fh.write("database,datasource,tablename,loadtype,watermark,is_active,targetpath\n")
        fh.write("db,s,a,Incremental,updated_at,1,x\ndb,s,a,Incremental,updated_at,1,x\ndb,s,a,snapshot,,1,x\n")
        fh.write("db,s,b,Incremental,updated_at,1,x\ndb,s,b,Full Load,,1,x\ndb,s,c,Full Load,,0,x\n")
    loads = {tuple(r) for r in accepted_loads(read_manifest(spark, path)).collect()}
    assert loads == {("a", "incremental", "incremental", "updated_at"), ("b", "full", "full load", None)}


def test_stopped_run_is_completed_and_batches_are_archived_under_their_stamp(spark):
    src = spark.createDataFrame([("x", 1, None, datetime(2024, 6, 1, tzinfo=UTC))], SCHEMA)
    manifest = manifest_df(spark, [(name, "Full Load", None, "1") for name in "abc"])
    lake, now, next_day = fresh() + "/lake", datetime(2024, 6, 2, 5, 0, tzinfo=UTC), datetime(2024, 6, 3, 5, 0, tzinfo=UTC)

    def stopped(name):
        if name == "b":
            raise KeyboardInterrupt
        return src

    with pytest.raises(KeyboardInterrupt):
        ingest(spark, manifest, stopped, lake, now, parallelism=1)
    assert ("a", "success") in {(r.tablename, r.status) for r in read_audit(spark, audit_path(lake)).collect()}
    ingest(spark, manifest, lambda _: src, lake, now)
    assert sorted((r.tablename, r.status) for r in read_audit(spark, audit_path(lake)).collect()) == [(n, "success") for n in "abc"]
    # The batch counts as landed at its run time, whatever became of it later.
    ingest(spark, manifest, lambda _: src, lake, next_day, write_audit=False)
    ingest(spark, manifest, lambda _: src, lake, next_day.replace(day=4))
    assert {r.batch_id for r in read_archive(spark, archive_path(lake, "a"), SCHEMA).collect()} == {"20240602050000", "20240603050000"}
