"""Silver tables: landed bronze batches turned into cleaned, merged tables.

``prepare_batches`` applies a table's row rules to landed rows (exact-repeat
removal, exact money, validity flag); ``refresh_silver`` merges them into the
stored table with the table's strategy. One call may carry one batch (the
daily run) or the whole landed history (a rebuild): both give the table that
applying the batches one at a time, in ``landed_at`` order, gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.functions.quality import distinct_batch, flag_valid, to_money
from marketlake.operators.merge import apply_scd1, apply_scd2, full_refresh
from marketlake.specs import BATCH_COLUMN, SCD1, SCD2, SNAPSHOT, TableSpec


def prepare_batches(
    spec: TableSpec, landed: DataFrame, batch_col: str = BATCH_COLUMN, distinct: bool = True
) -> DataFrame:
    """Row rules of one table over landed rows carrying their batch stamp.

    With ``distinct`` false the exact-repeat removal of the table (if any) is
    left to the merge, which does it inside its shuffle by key.
    """
    cols = spec.columns + ([batch_col] if batch_col in landed.columns else [])
    df = landed.select(*cols)
    if spec.distinct and distinct:
        df = distinct_batch(df)
    df = to_money(df, spec.money)
    return flag_valid(df, spec.required)


def refresh_silver(
    spec: TableSpec,
    target: DataFrame | None,
    landed: DataFrame,
    batch_col: str = BATCH_COLUMN,
    on_duplicate: str = "raise",
) -> DataFrame:
    """The silver table after merging landed rows into ``target`` (None: empty).

    Incremental tables take rows with a ``batch_col`` stamp (one or many
    batches); snapshot tables take the latest full extract and ignore the
    target. A merge key repeated within one batch raises, or with
    ``on_duplicate="latest"`` keeps its newest row.
    """
    if spec.strategy == SNAPSHOT:
        df = landed.select(*spec.columns)
        return full_refresh(df, spec.required)
    batches = prepare_batches(spec, landed, batch_col, distinct=False)
    if spec.strategy == SCD1:
        return apply_scd1(
            target, batches, spec.keys, spec.tracked, batch_col, distinct=spec.distinct, on_duplicate=on_duplicate
        )
    if spec.strategy == SCD2:
        return apply_scd2(
            target, batches, spec.keys, spec.tracked, batch_col, distinct=spec.distinct, on_duplicate=on_duplicate
        )
    raise ValueError(f"unknown strategy {spec.strategy!r}")


def build_silver(
    spec: TableSpec, landed: DataFrame, batch_col: str = BATCH_COLUMN, on_duplicate: str = "raise"
) -> DataFrame:
    """A silver table rebuilt from scratch from every landed batch."""
    return refresh_silver(spec, None, landed, batch_col, on_duplicate)
