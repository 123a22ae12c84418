"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_measures(left: DataFrame, right: DataFrame, keys: list[str], zero_type: str = "bigint") -> DataFrame:
    """``UNION ALL`` by name of two aggregated facts; a measure one side lacks is 0.

    Zeros are typed like the other side's column so the union needs no widening.
    """
    types = {f.name: f.dataType for f in left.schema.fields} | {f.name: f.dataType for f in right.schema.fields}
    measures_l = [c for c in left.columns if c not in keys]
    measures_r = [c for c in right.columns if c not in keys]
    measures = measures_l + [m for m in measures_r if m not in measures_l]

    def fill(df: DataFrame, have: list[str]) -> DataFrame:
        return df.select(
            *[F.col(k) for k in keys],
            *[F.col(m) if m in have else F.lit(0).cast(types.get(m, zero_type)).alias(m) for m in measures],
        )

    return fill(left, measures_l).unionByName(fill(right, measures_r))
