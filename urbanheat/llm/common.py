"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanheat.session import ensure_checkpoint_dir

#: The ASCII white space that separates words: space, tab to carriage return.
SPACE = r" \t-\r"

#: Tables of at most this many rows may be copied to every executor.
SMALL_ROWS = 100_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later
    steps neither recompute it nor lose it with an executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``rows`` rows; larger
    tables join by shuffling. ``df`` should be settled, as it is counted."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.btrim(text, F.lit(" \t\n\x0b\f\r")), f"[^{SPACE}]+[{SPACE}]*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` but for ``names`` (any letter case)."""
    gone = {n.lower() for n in names}
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in gone]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
