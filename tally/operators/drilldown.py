"""Drill-down: the best n children inside each of the best k parents, as one plan.

The parents are the first k rows of a parent ranking, so the parent side is
bounded by the literal k and is broadcast; the children are aggregated once
and semi-joined against it. No parent value ever reaches the driver and no
SQL text is assembled, so any parent name (apostrophes included) works. A
NULL parent matches nothing, as an equality would not match it either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.ranking import top_k, top_n_per_group


def drilldown(
    parents: DataFrame,
    parent_key: str,
    parent_order: Sequence[Column],
    k: int,
    children: DataFrame,
    child_order: Sequence[Column],
    n: int,
    rank_col: str = "rownum",
) -> DataFrame:
    """Children rows (already aggregated per parent and child) of the top-k parents, top n each."""
    chosen = (
        top_k(parents, parent_order, k)
        .select(parent_key)
        .where(F.col(parent_key).isNotNull())
    )
    kept = children.join(F.broadcast(chosen), on=parent_key, how="left_semi")
    return top_n_per_group(kept, [parent_key], child_order, n, rank_col)
