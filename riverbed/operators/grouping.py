"""Group folds and per-group user functions, run in Arrow batches.

Rows are hash-partitioned by the group key and sorted inside each partition, then handed
to ``mapInPandas``. The batch iterator yields complete groups only (the last, possibly
unfinished group of a batch is held until its end is seen), so a user function is called
once per group on a slice of a batch, instead of once per group as its own pandas call.

Folds that add, multiply or keep a maximum are associative and run twice: first over the
rows of each map task, gathered up to a fixed number so that a group costs one call and not
one per batch, then over the partial results of each group after the shuffle. A hot group
thus reaches its final task as a few partials per map task.
A per-group function that must see every row of a group (for example every tick of a
window) holds that group in memory in one task; group by key and time window to bound it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riverbed.session import ship_code

Fold = Callable[[np.ndarray], object]


# Rows that a task gathers before it folds them and passes the partial results on.
HELD_ROWS = 1_000_000


def add_counts(values: np.ndarray) -> int:
    """The word-count fold: add the counts of one group."""
    return int(values.sum())


def _group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Row positions where a new group starts in a key-sorted frame."""
    n = len(pdf)
    if n == 0:
        return np.array([], dtype=int)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        col = pdf[k]
        values = col.to_numpy()
        nulls = col.isna().to_numpy()
        same = np.empty(n, dtype=bool)
        same[0] = False
        same[1:] = (values[1:] == values[:-1]) | (nulls[1:] & nulls[:-1])
        change |= ~same
    return np.flatnonzero(change)


def complete_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut key-sorted batches so that each yielded frame holds only whole groups.

    The parts of a group that spans batches are joined once, when it ends.
    """
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        last = int(_group_starts(pdf, keys)[-1])
        if last == 0:
            goes_on = held and len(_group_starts(pd.concat([held[-1].iloc[-1:], pdf.iloc[:1]]), keys)) == 1
            if held and not goes_on:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(pdf)
            continue
        yield pd.concat([*held, pdf.iloc[:last]], ignore_index=True)
        held = [pdf.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def _schema_of(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)


def group_fold(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fold: Fold,
    out: str,
    out_type: str,
) -> DataFrame:
    """Fold ``value`` per group with an associative user function."""
    keys = list(keys)
    schema = f"{_schema_of(df, keys)}, `{out}` {out_type}"

    def fold_frame(pdf: pd.DataFrame, column: str) -> pd.DataFrame:
        groups = pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        order = np.argsort(groups, kind="stable")
        starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
        values = pdf[column].to_numpy()[order]
        ends = np.append(starts[1:], len(order))
        folded = pdf[keys].iloc[order[starts]].reset_index(drop=True)
        folded[out] = [fold(values[start:end]) for start, end in zip(starts.tolist(), ends.tolist())]
        return folded

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for pdf in batches:
            held.append(pdf)
            rows += len(pdf)
            if rows >= HELD_ROWS:
                yield fold_frame(pd.concat(held, ignore_index=True), value)
                held, rows = [], 0
        if rows:
            yield fold_frame(pd.concat(held, ignore_index=True), value)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in complete_groups(batches, keys):
            yield fold_frame(pdf, out)

    ship_code(df.sparkSession)
    partials = df.select(*keys, value).mapInPandas(partial, schema)
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    clustered = partials.repartition(width, *keys).sortWithinPartitions(*keys)
    return clustered.mapInPandas(final, schema)


def apply_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[tuple, pd.DataFrame], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``fn(key, rows)`` once per group, rows sorted by ``order``; collect its records.

    ``fn`` returns output records as tuples in the order of ``schema``'s columns.
    """
    keys, order = list(keys), list(order)
    names = [part.strip().split(" ")[0].strip("`") for part in schema.split(",") if part.strip()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in complete_groups(batches, keys):
            starts = _group_starts(pdf, keys)
            ends = np.append(starts[1:], len(pdf))
            key_values = [pdf[k].to_numpy() for k in keys]
            records: list[tuple] = []
            for s, e in zip(starts.tolist(), ends.tolist()):
                key = tuple(v[s] for v in key_values)
                records.extend(fn(key, pdf.iloc[s:e]))
            yield pd.DataFrame.from_records(records, columns=names)

    ship_code(df.sparkSession)
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    clustered = df.repartition(width, *keys).sortWithinPartitions(*keys, *order)
    return clustered.mapInPandas(run, schema)
