"""Gapless row numbers without funnelling rows through one task.

``monotonically_increasing_id`` has gaps and an unpartitioned ``row_number`` window runs on a
single task.  Both functions here number rows with a constant number of small side tables:

* ``with_file_order_id`` numbers rows in input order (files by path, rows by position in the
  file).  It needs one aggregate with a row per input file and no shuffle of the rows at all.
* ``with_positions`` numbers rows by arbitrary ordering columns, optionally restarting for
  every group.  Rows are range-partitioned and sorted once, numbered inside each task, and the
  result is checkpointed so both passes see the same layout; a side table with two rows per
  task then supplies the offsets.  A group larger than a task is split across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import checkpoint_root

# The per-task numbering runs in Python workers; ship this module's code with the task so
# executors need no separate installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_file_order_id(df: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Prepend ``id_col`` = ``start``.. over the rows of a file scan, in file-then-row order.

    ``df`` must be a Parquet scan (it uses the hidden ``_metadata`` columns).  The numbering
    depends only on the files, never on how the scan is split into tasks.
    """
    keyed = df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        *[F.col(f"`{c}`") for c in df.columns],
    )
    per_file = keyed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    numbered = keyed.join(bases, "_file")
    ident = (F.col("_base") + F.col("_row") + F.lit(start)).cast("bigint").alias(id_col)
    return numbered.select(ident, *[F.col(f"`{c}`") for c in df.columns])


def _group_keys(pdf: pd.DataFrame, group_cols: list[str]) -> pd.Series:
    """One hashable key per row for the group columns (NULLs compare equal to each other)."""
    if len(group_cols) == 1:
        col = pdf[group_cols[0]]
        return col.astype(object).where(col.notna(), None).map(lambda v: (v,))
    return pd.Series(list(pdf[group_cols].astype(object).where(pdf[group_cols].notna(), None).itertuples(index=False, name=None)), index=pdf.index)


def _local_ranks(columns: list[str], group_cols: list[str]):
    """A per-task function: rank rows inside each group in arrival order and report the edges.

    Rows arrive sorted by group, so a group is a run of equal keys; ranks are computed per
    Arrow batch with vectorised run detection, carrying the open run across batches.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        first_key, first_count = None, 0
        current_key, current_count = None, 0
        closed_first = False
        seen_any = False
        for pdf in batches:
            if pdf.empty:
                continue
            keys = _group_keys(pdf, group_cols) if group_cols else pd.Series([()] * len(pdf), index=pdf.index)
            prev = keys.shift(1)
            if seen_any:
                prev.iloc[0] = current_key
            starts = (keys != prev).to_numpy()
            if not seen_any:
                starts[0] = True
            run_id = starts.cumsum()
            ranks = pd.Series(1, index=pdf.index).groupby(run_id).cumsum().to_numpy() - 1
            if seen_any and not starts[0]:
                ranks[run_id == run_id[0]] += current_count
            # The first run of the task may continue a group from earlier tasks; remember its size.
            if not closed_first:
                if seen_any and starts[0]:
                    first_key, first_count = current_key, current_count
                    closed_first = True
                elif starts[1:].any():
                    first_key = keys.iloc[0]
                    first_count = int((run_id == run_id[0]).sum()) + (current_count if seen_any else 0)
                    closed_first = True
            last_run = run_id[-1]
            in_last = run_id == last_run
            current_key = keys.iloc[-1]
            current_count = int(ranks[in_last].max()) + 1
            seen_any = True
            yield pdf.assign(_pid=pid, _local=ranks, _kind=0, _count=0)
        if not seen_any:
            return
        edges = [(current_key, current_count)]
        if closed_first and first_key is not None:
            edges.insert(0, (first_key, first_count))
        rows = []
        for key, count in edges:
            row = dict.fromkeys(columns)
            row.update(zip(group_cols, key))
            row.update(_pid=pid, _local=0, _kind=1, _count=count)
            rows.append(row)
        yield pd.DataFrame(rows)

    return run


_LOW_33_BITS = (1 << 33) - 1


def _global_positions(df: DataFrame, ranged: DataFrame, col: str, start: int) -> DataFrame:
    """Positions over the whole frame: task offsets from a side table with a row per task.

    ``monotonically_increasing_id`` holds the task number in its upper bits and the row's
    position inside the task in its lower 33 bits.  The layout is checkpointed, because range
    boundaries come from a sample and would differ if the rows were laid out a second time.
    """
    marked = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    marked = marked.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_33_BITS)))
    sizes = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    joined = marked.join(F.broadcast(bases), "_pid")
    pos = (F.col("_base") + F.col("_local") + F.lit(start)).cast("bigint").alias(col)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], pos)


def with_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    col: str = "pos",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``col``: the 1-based (or ``start``-based) rank of each row by ``order_cols``,
    restarting in every group of ``group_cols``.  Ties are broken once and kept stable."""
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = [F.col(c) for c in group_cols]
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *groups, *orders).sortWithinPartitions(*groups, *orders)
    if not group_cols:
        return _global_positions(df, ranged, col, start)
    # Edge rows leave the data columns empty, so every column must admit NULL here.
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
        + [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_local", T.LongType()),
            T.StructField("_kind", T.IntegerType()),
            T.StructField("_count", T.LongType()),
        ]
    )
    marked = ranged.mapInPandas(_local_ranks(df.columns, list(group_cols)), out_schema).checkpoint(eager=True)
    edges = marked.where(F.col("_kind") == 1).select("_pid", *group_cols, "_count")
    if group_cols:
        earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    else:
        earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # A group's offset inside a task is the size of its rows in earlier tasks; only the first
    # group of a task can have such rows, so the side table has at most two rows per task.
    bases = (
        edges.select("_pid", *group_cols, F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_base"))
        .dropDuplicates(["_pid", *group_cols])
    )
    rows = marked.where(F.col("_kind") == 0).drop("_kind", "_count")
    cond = [rows["_pid"] == bases["_pid"]] + [rows[c].eqNullSafe(bases[c]) for c in group_cols]
    joined = rows.join(F.broadcast(bases), cond, "left")
    pos = (F.coalesce(bases["_base"], F.lit(0)) + rows["_local"] + F.lit(start)).cast("bigint").alias(col)
    return joined.select(*[rows[f"`{c}`"] for c in df.columns], pos)
