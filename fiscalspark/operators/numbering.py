"""Row numbers, running sums and forward fills within groups that may be huge.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task.
When one key holds a large share of a table (one reservation header, one
department's pool family), that task does the work of the whole job. The
functions here divide every group into chunks instead:

1. A row's chunk follows from its order columns: later rows never have a lower chunk.
   Rows in the order of ids take their id divided by ``CHUNK_IDS``. Where values may crowd
   together, such as times or sums of money, ``equal_chunks`` gives chunks of equal row counts.
2. Aggregate each (group, chunk) to its row count, sum and last non-null value.
3. A window over these gives each chunk the totals of its group's earlier chunks.
4. The totals are unioned back as marker rows in front of their chunk's rows; one
   window over (group, chunk) adds them to the local running values.

The chunks are the same whenever a lost task is repeated. Only ``equal_chunks`` runs when
the plan is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.session import checkpoint_root

_CHUNK = "__chunk"
_MARK = "__mark"

#: Ids are unique, so a chunk of this many ids holds as many rows at most.
CHUNK_IDS = 1_000_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_chunk(col: str, after: Sequence[str] = ()) -> Column:
    """Chunk for rows ordered by ``after`` (nulls last), then by the id ``col``."""
    leading = [part for c in after for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(*[c.alias(f"c{k}") for k, c in enumerate([*leading, F.floor(F.col(col) / F.lit(CHUNK_IDS))])])


def equal_chunks(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out: str = "chunk") -> DataFrame:
    """The rows with a ``chunk`` that rises along the order and holds about as many rows as any other.

    The chunks are Spark's range partitions, whose bounds come from a sample of the rows. The
    rows are checkpointed, so that every reader finds them in the same chunk.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(out, F.spark_partition_id()).checkpoint()


def running_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    *,
    chunk: Column,
    row_number: str | None = None,
    sums: Mapping[str, Column] | None = None,
    fills: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values within each group, in the given order.

    ``chunk``: a value that never falls along the order (see ``id_chunk``).
    ``row_number``: name of a 1-based row number column.
    ``sums``: output name -> numeric expression; the running sum includes the row.
    ``fills``: output name -> expression; the last non-null value up to the row
    (fills need ascending, non-null order columns given by name).
    ``order_cols`` must order rows totally within a group for the results to be
    deterministic. Group columns may hold NULLs; NULL is its own group.
    """
    orders, groups = [_as_col(c) for c in order_cols], list(group_cols)
    sums = {**(sums or {}), **({row_number: F.lit(1).cast("long")} if row_number else {})}
    fills = dict(fills or {})
    rows = df.select("*", chunk.alias(_CHUNK), *[v.alias(f"__s_{k}") for k, v in sums.items()],
                     *[v.alias(f"__f_{k}") for k, v in fills.items()])
    added, filled = [f"__s_{k}" for k in sums], [f"__f_{k}" for k in fills]

    summary = rows.groupBy(*groups, _CHUNK).agg(
        *[F.sum(k).alias(k) for k in added],
        *[F.max_by(k, F.when(F.col(k).isNotNull(), F.struct(*orders))).alias(k) for k in filled])
    earlier = Window.partitionBy(*groups).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    marks = summary.select(
        *groups, _CHUNK, F.lit(0).alias(_MARK),
        *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(k) for k in added],
        *[F.last(k, ignorenulls=True).over(earlier).alias(k) for k in filled])

    # Marker rows carry the totals of earlier chunks; their data columns are NULL.
    both = rows.withColumn(_MARK, F.lit(1)).unionByName(marks, allowMissingColumns=True)
    upto = (Window.partitionBy(*groups, _CHUNK).orderBy(F.col(_MARK), *orders)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = {k: F.sum(f"__s_{k}").over(upto) for k in sums}
    values |= {k: F.last(f"__f_{k}", ignorenulls=True).over(upto) for k in fills}
    if row_number:
        values[row_number] = values[row_number].cast("int")
    return both.withColumns(values).where(F.col(_MARK) == 1).drop(*added, *filled, _CHUNK, _MARK)


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, *, chunk: Column,
                         out: str = "line_number") -> DataFrame:
    """Dense 1..n row number per group in the given order (see ``running_within_groups``)."""
    return running_within_groups(df, group_cols, order_cols, chunk=chunk, row_number=out)
