"""As-of (point-in-time) join that matches each row to the version in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from slipway.operators.ordered import running_last, with_running_aggregates

_TIME_COL = "_at"
_IS_PROBE_COL = "_asks"


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the latest version of its key where `valid_from_col` <= `time_col`.

    Version columns are null if there is no match. Both sides are unioned into one timeline per key and
    versions are forward-filled, so the cost scales with the sum of the input sizes, not their product.
    Versions with the same key and timestamp must be exact duplicates. The inputs must have no
    columns in common other than the join keys.
    """
    value_cols = [name for name in versions.columns if name not in join_keys]
    timeline = df.withColumns(
        {_TIME_COL: col(time_col), _IS_PROBE_COL: lit(True)}
    ).unionByName(
        versions.dropna(subset=[*join_keys, valid_from_col]).withColumns(
            {_TIME_COL: col(valid_from_col), _IS_PROBE_COL: lit(False)}
        ),
        allowMissingColumns=True,
    )
    # Wrap values in structs so a version's null overrides an earlier value. One struct each allows column pruning.
    forward_fills = {
        name: running_last(when(~col(_IS_PROBE_COL), struct(name)))
        for name in value_cols
    }
    return (
        with_running_aggregates(
            timeline, join_keys, [_TIME_COL, _IS_PROBE_COL], forward_fills
        )
        .filter(_IS_PROBE_COL)
        .select(*df.columns, *(col(name)[name].alias(name) for name in value_cols))
    )
