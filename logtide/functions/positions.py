"""Stream positions: (sequence number, sub-sequence number) in numeric order.

A sequence number is an unbounded decimal integer (normally 56 digits, which overflows
``DECIMAL(38,0)``). It is kept as text without leading zeros, and its length sorts first, so the
triple ``(pos_len, pos_seq, pos_sub)`` orders exactly as the numbers do. A sequence that is not
one or more ASCII digits has no position: all three parts are NULL together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def valid_sequence(seq: Column, sub: Column | None = None) -> Column:
    ok = F.coalesce(seq.rlike(DIGITS), F.lit(False))
    if sub is not None:
        ok = ok & sub.isNotNull()
    return ok


def canonical_sequence(seq: Column) -> Column:
    """Digits without leading zeros ('0' when all zeros)."""
    return F.regexp_replace(seq, r"^0+(?=[0-9])", "")


def position_columns(seq: Column, sub: Column) -> dict[str, Column]:
    """``pos_len``, ``pos_seq``, ``pos_sub``; all NULL when the sequence is invalid."""
    ok = valid_sequence(seq, sub)
    canon = canonical_sequence(seq)
    return {
        "pos_len": F.when(ok, F.length(canon)).cast("int"),
        "pos_seq": F.when(ok, canon),
        "pos_sub": F.when(ok, sub).cast("int"),
    }


def position_struct(seq: Column, sub: Column) -> Column:
    """A sortable struct ``(len, seq, sub)``; NULL as a whole when the position is invalid."""
    ok = valid_sequence(seq, sub)
    canon = canonical_sequence(seq)
    return F.when(
        ok,
        F.struct(
            F.length(canon).cast("int").alias("len"),
            canon.alias("seq"),
            sub.cast("int").alias("sub"),
        ),
    )


def with_position(df, seq: str = "sequence_number", sub: str = "sub_sequence_number", name: str = "pos"):
    return df.withColumn(name, position_struct(F.col(seq), F.col(sub)))
