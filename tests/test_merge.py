"""Type 1 and type 2 merges: worked cases and a brute-force replay comparison."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from marketlake.operators.merge import apply_scd1, apply_scd2, classify_changes, scd1_merge, scd2_merge

T0 = datetime(2024, 1, 1, 5, 0, tzinfo=timezone.utc)
T1 = datetime(2024, 1, 2, 5, 0, tzinfo=timezone.utc)
T2 = datetime(2024, 1, 3, 5, 0, tzinfo=timezone.utc)

BATCH = StructType(
    [
        StructField("k", StringType()),
        StructField("v", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("is_valid", BooleanType()),
        StructField("landed_at", TimestampType()),
    ]
)
SCD1_TABLE = StructType(BATCH.fields[:4])
SCD2_TABLE = StructType(
    BATCH.fields[:4]
    + [
        StructField("start_date", TimestampType()),
        StructField("end_date", TimestampType()),
        StructField("is_active", BooleanType()),
    ]
)


def _utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def rows(df, cols):
    out = []
    for r in df.collect():
        out.append(tuple(_utc(r[c]) if isinstance(r[c], datetime) else r[c] for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def batch_df(spark, recs):
    return spark.createDataFrame(
        [(k, v, u, v is not None and k is not None, t) for k, v, u, t in recs], BATCH
    )


# Brute force: apply batches one at a time, row by row, in stamp order. ----------------


def fold_scd1(batches):
    table = []
    for _, batch in sorted(batches, key=lambda b: b[0]):
        for k, v, u in batch:
            row = {"k": k, "v": v, "updated_at": u, "is_valid": k is not None and v is not None}
            if k is None:
                table.append(row)
                continue
            hit = [i for i, t in enumerate(table) if t["k"] == k]
            if not hit:
                table.append(row)
            elif table[hit[0]]["v"] != v:
                table[hit[0]] = row
    return table


def fold_scd2(batches, skip_stale=True):
    versions = []
    for t, batch in sorted(batches, key=lambda b: b[0]):
        for k, v, u in batch:
            row = {"k": k, "v": v, "updated_at": u, "is_valid": k is not None and v is not None}
            if k is None:
                versions.append({**row, "start_date": t, "end_date": None, "is_active": True})
                continue
            active = [x for x in versions if x["k"] == k and x["is_active"]]
            if active and skip_stale and t <= active[0]["start_date"]:
                continue
            if active and active[0]["v"] == v:
                continue
            for x in active:
                x["end_date"] = t
                x["is_active"] = False
            versions.append({**row, "start_date": t, "end_date": None, "is_active": True})
    return versions


def random_batches(seed, n_batches=5):
    rnd = random.Random(seed)
    out = []
    for b in range(n_batches):
        t = T0 + timedelta(hours=12 * b)
        keys = rnd.sample(["a", "b", "c", "d", "e"], rnd.randint(0, 5))
        batch = []
        for k in keys:
            batch.append((k, rnd.choice([None, "x", "y", "X", " y"]), t - timedelta(minutes=rnd.randint(0, 3000))))
        for _ in range(rnd.randint(0, 2)):
            batch.append((None, rnd.choice(["x", None]), t))
        out.append((t, batch))
    return out


def _flat(batches):
    return [(k, v, u, t) for t, b in batches for k, v, u in b]


def _as_tuples(recs, cols):
    return sorted(
        [tuple(r[c] for c in cols) for r in recs], key=lambda t: tuple((x is None, str(x)) for x in t)
    )


@pytest.mark.parametrize("seed", range(6))
def test_scd1_replay_matches_row_by_row_fold(spark, seed):
    batches = random_batches(seed)
    got = apply_scd1(None, batch_df(spark, _flat(batches)), ["k"], ["v"])
    cols = ["k", "v", "updated_at", "is_valid"]
    assert rows(got, cols) == _as_tuples(fold_scd1(batches), cols)


@pytest.mark.parametrize("seed", range(6))
def test_scd2_replay_matches_row_by_row_fold(spark, seed):
    batches = random_batches(seed)
    got = apply_scd2(None, batch_df(spark, _flat(batches)), ["k"], ["v"])
    cols = ["k", "v", "updated_at", "is_valid", "start_date", "end_date", "is_active"]
    assert rows(got, cols) == _as_tuples(fold_scd2(batches), cols)


@pytest.mark.parametrize("seed", range(4))
def test_batches_applied_one_by_one_equal_all_at_once(spark, seed):
    batches = random_batches(seed + 100)
    all_at_once = apply_scd2(None, batch_df(spark, _flat(batches)), ["k"], ["v"])
    table = None
    for t, b in batches:
        step = batch_df(spark, [(k, v, u, t) for k, v, u in b])
        table = apply_scd2(table, step, ["k"], ["v"])
        table = spark.createDataFrame(table.collect(), SCD2_TABLE)
    cols = ["k", "v", "updated_at", "is_valid", "start_date", "end_date", "is_active"]
    assert rows(table, cols) == rows(all_at_once, cols)

    one = None
    for t, b in batches:
        step = batch_df(spark, [(k, v, u, t) for k, v, u in b])
        one = apply_scd1(one, step, ["k"], ["v"])
        one = spark.createDataFrame(one.collect(), SCD1_TABLE)
    cols1 = ["k", "v", "updated_at", "is_valid"]
    assert rows(one, cols1) == rows(apply_scd1(None, batch_df(spark, _flat(batches)), ["k"], ["v"]), cols1)


def _stored1(spark, recs):
    return spark.createDataFrame([(k, v, u, k is not None and v is not None) for k, v, u in recs], SCD1_TABLE)


def test_scd1_cases(spark):
    old, new = T0, T1
    stored = _stored1(spark, [("a", "x", old), ("b", "x", old), ("c", None, old), ("d", "x", old), (None, "x", old)])
    batch = batch_df(
        spark,
        [
            ("a", "x", new, T1),  # replay: unchanged, stamp kept
            ("b", "y", new, T1),  # change
            ("c", None, new, T1),  # NULL to NULL: unchanged
            ("e", "x", new, T1),  # new key
            (None, "x", new, T1),  # NULL key inserted again
        ],
    )
    got = rows(scd1_merge(stored, batch, ["k"], ["v"]), ["k", "v", "updated_at"])
    assert got == sorted(
        [("a", "x", old), ("b", "y", new), ("c", None, old), ("d", "x", old), ("e", "x", new), (None, "x", old), (None, "x", new)],
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def test_scd1_stale_row_still_overwrites(spark):
    stored = _stored1(spark, [("a", "y", T2)])
    batch = batch_df(spark, [("a", "x", T0, T2)])
    assert rows(scd1_merge(stored, batch, ["k"], ["v"]), ["k", "v", "updated_at"]) == [("a", "x", T0)]


def test_duplicate_key_in_batch_raises(spark):
    batch = batch_df(spark, [("a", "x", T0, T1), ("a", "y", T0, T1)])
    with pytest.raises(Exception, match="merge key repeats"):
        apply_scd1(None, batch, ["k"], ["v"]).collect()
    with pytest.raises(Exception, match="merge key repeats"):
        apply_scd2(None, batch, ["k"], ["v"]).collect()


def test_scd2_cases(spark):
    stored = spark.createDataFrame(
        [
            ("a", "x", T0, True, T0, None, True),
            ("b", "x", T0, True, T0, None, True),
            ("c", "z", T0, True, T0, T0 + timedelta(hours=1), False),
            ("c", "x", T0, True, T0 + timedelta(hours=1), None, True),
        ],
        SCD2_TABLE,
    )
    batch = spark.createDataFrame(
        [("a", "y", T1, True), ("b", "x", T1, True), ("c", "z", T1, True), ("n", None, T1, False)],
        StructType(BATCH.fields[:4]),
    )
    got = rows(scd2_merge(stored, batch, ["k"], ["v"], T2), ["k", "v", "start_date", "end_date", "is_active"])
    want = [
        ("a", "x", T0, T2, False),
        ("a", "y", T2, None, True),
        ("b", "x", T0, None, True),
        ("c", "x", T0 + timedelta(hours=1), T2, False),
        ("c", "z", T0, T0 + timedelta(hours=1), False),
        ("c", "z", T2, None, True),
        ("n", None, T2, None, True),
    ]
    assert got == sorted(want, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_replaying_applied_batches_changes_only_null_keys(spark):
    batches = random_batches(7)
    flat = batch_df(spark, _flat(batches))
    first = apply_scd2(None, flat, ["k"], ["v"])
    first = spark.createDataFrame(first.collect(), SCD2_TABLE)
    second = apply_scd2(first, flat, ["k"], ["v"])
    cols = ["k", "v", "start_date", "end_date", "is_active"]
    keyed_first = [r for r in rows(first, cols) if r[0] is not None]
    keyed_second = [r for r in rows(second, cols) if r[0] is not None]
    assert keyed_first == keyed_second
    nulls = [r for r in rows(first, cols) if r[0] is None]
    assert len([r for r in rows(second, cols) if r[0] is None]) == 2 * len(nulls)


def test_classify_changes(spark):
    stored = _stored1(spark, [("a", "x", T0), ("b", "x", T0), ("c", None, T0)])
    batch = batch_df(spark, [("a", "x", T1, T1), ("b", "X", T1, T1), ("c", None, T1, T1), ("d", "x", T1, T1), (None, "x", T1, T1)])
    got = {(r["k"], r["change"]) for r in classify_changes(stored, batch, ["k"], ["v"]).collect()}
    assert got == {("a", "unchanged"), ("b", "changed"), ("c", "unchanged"), ("d", "new"), (None, "new")}


def test_merge_result_does_not_depend_on_partitioning(spark):
    batches = random_batches(11, n_batches=8)
    flat = batch_df(spark, _flat(batches))
    cols = ["k", "v", "updated_at", "is_valid", "start_date", "end_date", "is_active"]
    base = rows(apply_scd2(None, flat, ["k"], ["v"]), cols)
    for n in (1, 3, 7):
        assert rows(apply_scd2(None, flat.repartition(n), ["k"], ["v"]), cols) == base
    base1 = rows(apply_scd1(None, flat, ["k"], ["v"]), cols[:4])
    assert rows(apply_scd1(None, flat.repartition(5, F.col("v")), ["k"], ["v"]), cols[:4]) == base1


def test_repeated_key_can_keep_the_newest_row(spark):
    batch = batch_df(spark, [("a", "x", T0, T1), ("a", "y", T1, T1), ("b", "z", T0, T1), ("b", "z", T0, T1)])
    got = rows(apply_scd1(None, batch, ["k"], ["v"], on_duplicate="latest"), ["k", "v", "updated_at"])
    assert got == [("a", "y", T1), ("b", "z", T0)]
    hist = apply_scd2(None, batch, ["k"], ["v"], on_duplicate="latest", distinct=True)
    assert rows(hist, ["k", "v", "is_active"]) == [("a", "y", True), ("b", "z", True)]


@pytest.mark.parametrize("seed", range(3))
def test_history_has_one_active_version_and_tiles_time(spark, seed):
    from marketlake.operators.history import history_violations

    batches = random_batches(seed + 40, n_batches=7)
    hist = apply_scd2(None, batch_df(spark, _flat(batches)), ["k"], ["v"])
    assert history_violations(hist, ["k"]).count() == 0
