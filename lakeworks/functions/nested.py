"""Nested struct and array expressions: null-safe paths, counts, weighted sums, flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_count(c: Column | str) -> Column:
    """Number of elements; 0 when the array is null or empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.array_size(c), F.lit(0)).cast("bigint")


def array_weighted_sum(c: Column | str, qty: str = "qty", cost: str = "unit_cost") -> Column:
    """Sum of ``qty * cost`` over an array of structs; nulls add nothing; 0.0 when empty."""
    c = F.col(c) if isinstance(c, str) else c
    total = F.aggregate(
        c,
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + F.coalesce(x[qty] * x[cost], F.lit(0.0)),
    )
    return F.coalesce(total, F.lit(0.0))


def flatten_struct_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten every struct leaf into a top-level column named by its path joined by ``sep``.

    Arrays are not expanded. A null parent struct gives nulls in all of its leaves.
    """

    def leaves(schema: StructType, prefix: list[str]) -> list[Column]:
        out: list[Column] = []
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType):
                out.extend(leaves(field.dataType, path))
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                out.append(ref.alias(sep.join(path)))
        return out

    return df.select(*leaves(df.schema, []))
