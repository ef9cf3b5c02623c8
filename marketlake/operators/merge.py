"""Change detection and the two merges of silver tables.

Both merges come in one set-based form: ``apply_scd1`` and ``apply_scd2`` take
the stored table and *any number* of landed batches and return exactly what
applying the batches one by one, in batch order, would give. They shuffle the
keyed rows once by merge key and decide everything with ordered windows:

* a batch row *changes* its key when any tracked column differs, NULL equal to
  NULL, from the row before it for that key (the stored row, or the previous
  batch's row);
* type 1 keeps, per key, the last row that changed it; later rows that change
  nothing leave the stored ``updated_at`` and ``is_valid`` in place;
* type 2 turns every changing row into a version that starts at its batch
  stamp and ends where the key's next version starts.

A key occurs at most once per batch (a repeat raises), so the rows of one key
are bounded by the number of extract runs, never by the data volume: the
window over a key cannot blow up, even for a hot key. Rows whose key has a
NULL part never match anything and are inserted (type 1) or open their own
version (type 2) without entering the shuffle.

Replaying a batch that is already applied to a type 2 table changes nothing:
batch rows not later than the key's active version are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from marketlake.functions.quality import all_present

_ORD = "__ord"
_SEED = "__seed"


def keys_present(keys: Sequence[str]) -> Column:
    """True when every key part is non-NULL: only such keys can match."""
    return all_present(keys)


def differs(tracked: Sequence[str], left: callable, right: callable) -> Column:
    """OR over tracked columns of ``left(c) IS DISTINCT FROM right(c)``."""
    parts = [~left(c).eqNullSafe(right(c)) for c in tracked]
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def _duplicate_error(keys: Sequence[str], batch_col: str) -> Column:
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return F.raise_error(
        F.concat(
            F.lit("merge key repeats within one batch: key="),
            key_text,
            F.lit(f" {batch_col}="),
            F.col(batch_col).cast("string"),
        )
    )


def classify_changes(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Label each batch row ``new``, ``changed`` or ``unchanged`` against the target.

    A NULL key part never matches, so such rows are ``new``. Comparison of
    tracked columns treats NULL as equal to NULL; text compares exactly.
    Adds a ``change`` column to the batch rows.
    """
    stored = target.where(keys_present(keys)).select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"__t_{c}") for c in tracked],
        F.lit(True).alias("__matched"),
    )
    joined = batch.join(stored, list(keys), "left")
    change = (
        F.when(F.col("__matched").isNull(), F.lit("new"))
        .when(differs(tracked, F.col, lambda c: F.col(f"__t_{c}")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*[F.col(c) for c in batch.columns], change.alias("change"))


def _ordered(df: DataFrame, batch_col: str, seed: bool) -> DataFrame:
    """Add the ordering column: stored rows first, then batches by stamp."""
    if seed:
        return df.withColumn(_SEED, F.lit(0)).withColumn(_ORD, F.lit(-1).cast("long"))
    return df.withColumn(_SEED, F.lit(1)).withColumn(
        _ORD, F.unix_micros(F.col(batch_col).cast(TimestampType()))
    )


RAISE = "raise"
LATEST = "latest"


def _split(
    batches: DataFrame,
    keys: Sequence[str],
    distinct: bool,
    on_duplicate: str = RAISE,
    batch_col: str = "landed_at",
) -> tuple[DataFrame, DataFrame]:
    """Rows with a complete key, and rows with a NULL key part (which never match).

    With ``distinct``, rows equal in every column are dropped first. With
    ``on_duplicate="latest"`` a key repeated within one batch keeps only its
    row with the newest ``updated_at`` (ties broken by every other column, so
    the choice is deterministic); by default the merge raises instead. Keyed
    rows are spread by key before either step: neither needs a shuffle of its
    own, and the merge window over the same key reuses the partitioning.
    NULL-key rows are deduplicated apart, so they never pile up in one task.
    """
    if on_duplicate not in (RAISE, LATEST):
        raise ValueError(f"on_duplicate must be {RAISE!r} or {LATEST!r}")
    present = keys_present(keys)
    keyed = batches.where(present)
    loose = batches.where(~present)
    if distinct or on_duplicate == LATEST:
        keyed = keyed.repartition(*keys)
    if distinct:
        keyed = keyed.distinct()
        loose = loose.distinct()
    if on_duplicate == LATEST:
        others = [F.col(c).asc_nulls_first() for c in batches.columns if c not in keys and c not in (batch_col, "updated_at")]
        newest = Window.partitionBy(*keys, batch_col).orderBy(F.col("updated_at").desc_nulls_last(), *others)
        keyed = keyed.withColumn("__pick", F.row_number().over(newest)).where(F.col("__pick") == 1).drop("__pick")
    return keyed, loose


def _touched(stored: DataFrame, keyed_batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split stored keyed rows into those whose key the batch touches and the rest.

    Only touched keys need the ordered merge; the rest pass through unchanged
    and unshuffled when the batch's distinct keys are small enough for
    adaptive execution to broadcast them. Otherwise the join shuffles the
    stored rows once by key, and the merge window reuses that partitioning.
    """
    hits = keyed_batch.select(*keys).distinct().withColumn("__hit", F.lit(True))
    marked = stored.join(hits, list(keys), "left")
    touched = marked.where(F.col("__hit").isNotNull()).drop("__hit")
    rest = marked.where(F.col("__hit").isNull()).drop("__hit")
    return touched, rest


def apply_scd1(
    target: DataFrame | None,
    batches: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    batch_col: str = "landed_at",
    distinct: bool = False,
    on_duplicate: str = RAISE,
) -> DataFrame:
    """Type 1 upsert of any number of batches into ``target``, in batch order.

    ``batches`` holds the silver columns plus ``batch_col``; ``target`` holds
    the silver columns (or is None for an empty table). Per key, a changed row
    overwrites every non-key column; an unchanged row keeps the stored row with
    its old ``updated_at`` and ``is_valid``; unmatched and NULL-key rows are
    inserted; stored keys absent from the batches stay. A non-NULL key that
    repeats within one batch raises, unless ``on_duplicate="latest"``.
    """
    columns = [c for c in batches.columns if c != batch_col]
    present = keys_present(keys)
    keyed, loose = _split(batches, keys, distinct, on_duplicate, batch_col)
    rows = _ordered(keyed, batch_col, seed=False)
    untouched = None
    if target is not None:
        touched, untouched = _touched(target.where(present).select(*columns), keyed, keys)
        stored = _ordered(
            touched.withColumn(batch_col, F.lit(None).cast(TimestampType())),
            batch_col,
            seed=True,
        )
        rows = stored.unionByName(rows)
    w = Window.partitionBy(*keys).orderBy(_ORD)
    dup = F.lag(_ORD).over(w) == F.col(_ORD)
    first = F.lag(_ORD).over(w).isNull()
    change = (
        F.when(dup, _duplicate_error(keys, batch_col).cast(BooleanType()))
        .when(first, F.lit(True))
        .otherwise(differs(tracked, F.col, lambda c: F.lag(c).over(w)))
    )
    changed = rows.withColumn("__change", change).where(F.col("__change"))
    last = F.max(_ORD).over(Window.partitionBy(*keys))
    current = (
        changed.withColumn("__last", last).where(F.col(_ORD) == F.col("__last")).select(*columns)
    )

    inserted = loose.select(*columns)
    out = current.unionByName(inserted)
    if target is not None:
        out = out.unionByName(untouched.select(*columns))
        out = out.unionByName(target.where(~present).select(*columns))
    return out


def scd1_merge(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    batch_col: str = "landed_at",
) -> DataFrame:
    """Type 1 upsert of one batch (see ``apply_scd1``)."""
    return apply_scd1(target, batch, keys, tracked, batch_col)


def apply_scd2(
    target: DataFrame | None,
    batches: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    batch_col: str = "landed_at",
    distinct: bool = False,
    on_duplicate: str = RAISE,
) -> DataFrame:
    """Type 2 merge of any number of batches into a history table, in batch order.

    Each batch takes effect at its own stamp. A batch row whose key has an
    active version closes it (``is_active`` false, ``end_date`` = stamp) and
    opens a new version when a tracked column differs; otherwise nothing
    changes. A row with no active match, or with a NULL key part, opens a
    version (``start_date`` = stamp, ``end_date`` NULL, active). Closed
    versions, and active versions of keys the batches do not touch, are never
    shuffled for the merge. Batch rows not later than
    the key's active version are already applied and are ignored, which makes
    replays idempotent. A non-NULL key repeating within one batch raises.
    """
    silver = [c for c in batches.columns if c != batch_col]
    columns = silver + ["start_date", "end_date", "is_active"]
    present = keys_present(keys)

    keyed_rows, loose = _split(batches, keys, distinct, on_duplicate, batch_col)
    rows = _ordered(keyed_rows, batch_col, seed=False).withColumn(
        "start_date", F.col(batch_col).cast(TimestampType())
    )
    kept = None
    if target is not None:
        open_keyed, untouched = _touched(target.where(F.col("is_active") & present).select(*columns), keyed_rows, keys)
        kept = target.where(~(F.col("is_active") & present)).select(*columns).unionByName(untouched)
        seed = _ordered(
            open_keyed.drop("end_date", "is_active").withColumn(
                batch_col, F.lit(None).cast(TimestampType())
            ),
            batch_col,
            seed=True,
        )
        rows = seed.unionByName(rows)

    w = Window.partitionBy(*keys).orderBy(_ORD)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active_start = F.first(F.when(F.col(_SEED) == 0, F.col("start_date")), ignorenulls=True).over(running)
    fresh = rows.withColumn("__active_start", active_start).where(
        F.col("__active_start").isNull()
        | (F.col(_SEED) == 0)
        | (F.col("start_date") > F.col("__active_start"))
    )
    dup = F.lag(_ORD).over(w) == F.col(_ORD)
    first = F.lag(_ORD).over(w).isNull()
    change = (
        F.when(dup, _duplicate_error(keys, batch_col).cast(BooleanType()))
        .when(first, F.lit(True))
        .otherwise(differs(tracked, F.col, lambda c: F.lag(c).over(w)))
    )
    versions = fresh.withColumn("__change", change).where(F.col("__change"))
    end = F.lead("start_date").over(w)
    keyed = versions.withColumn("end_date", end).withColumn(
        "is_active", F.col("end_date").isNull()
    ).select(*columns)

    opened = (
        loose.withColumn("start_date", F.col(batch_col).cast(TimestampType()))
        .withColumn("end_date", F.lit(None).cast(TimestampType()))
        .withColumn("is_active", F.lit(True))
        .select(*columns)
    )
    out = keyed.unionByName(opened)
    if kept is not None:
        out = out.unionByName(kept)
    return out


def scd2_merge(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    effective_at,
) -> DataFrame:
    """Type 2 merge of one batch effective at ``effective_at`` (see ``apply_scd2``)."""
    stamped = batch.withColumn("__effective", F.lit(effective_at).cast(TimestampType()))
    return apply_scd2(target, stamped, keys, tracked, batch_col="__effective")


def full_refresh(batch: DataFrame, required: Sequence[str]) -> DataFrame:
    """A snapshot table reloaded from the latest full extract, validity-flagged.

    Every row is kept, repeats included; nothing of the previous content
    survives (the caller overwrites the table, and keeps it when the extract
    failed).
    """
    return batch.withColumn("is_valid", all_present(required))
