"""Hash and sort key expressions for comparing and ordering full rows without shuffling them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import AtomicType, StructField

from emberlake.functions.casts import quoted

FINGERPRINT_COLUMNS = ("hash_a", "hash_b")


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns and their null flags, since ``xxhash64`` alone skips nulls."""
    hash_inputs = [str(seed)]
    for field in fields:
        name = quoted(field.name)
        hash_inputs += [
            name if isinstance(field.dataType, AtomicType) else f"to_json({name})",
            f"{name} IS NULL",
        ]
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def fingerprint(fields: Iterable[StructField]) -> list[Column]:
    """Return two independent row hashes, aliased to ``FINGERPRINT_COLUMNS``.

    One hash is enough for change detection. Both are needed to avoid collisions across billions of rows.
    """
    fields = list(fields)
    return [
        row_hash(fields, seed).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS, start=1)
    ]


def nulls_last(*column_names: str) -> list[Column]:
    """Return struct fields pairing a null flag with each column's value, so ``min`` orders nulls last."""
    return [
        sort_key
        for name in column_names
        for sort_key in (isnull(name).alias(f"no_{name}"), col(name))
    ]
