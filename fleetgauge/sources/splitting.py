"""Partition a query's rows evenly for parallel JDBC reads, using a histogram computed by the database.

Equal-width ranges would be skewed: IDs have large gaps, and timestamps cluster around the polls. Oversized ranges are
therefore split repeatedly, each time between their actual minimum and maximum values. If a single value is still too
frequent, its rows are split on the next column.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from typing import NamedTuple

SplitValue = int | date | datetime

# Runs a query in which `{rows}` is a placeholder for the source rows, and collects its small result.
QueryRunner = Callable[[str], list[tuple]]

# Splits are capped at 1/N of the target partition size, which bounds how far a partition can exceed that target.
SPLITS_PER_READER = 4

# Approximate number of boundaries added per pass. Two or three passes are typical; too few only cause partition skew.
BOUNDARIES_PER_PASS = 128
MAX_PASSES = 16


class HistogramBucket(NamedTuple):
    """A histogram bucket's minimum value, maximum value and row count."""

    least: SplitValue
    greatest: SplitValue
    n_rows: int


class Split(NamedTuple):
    """A subset of rows, described by its row count and the SQL predicates that together select it."""

    n_rows: int
    conditions: tuple[str, ...]


def to_jdbc_literal(value: SplitValue) -> str:
    """Format a number, date or timestamp as a literal that every JDBC driver accepts."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)


def all_of(conditions: Sequence[str]) -> str:
    return " AND ".join(conditions) or "1 = 1"


def any_of(conditions: Sequence[str]) -> str:
    return f"({' OR '.join(conditions) or '1 = 0'})"


def _build_bucket_index_sql(
    column: str, boundaries: Sequence[SplitValue], offset: int = 0
) -> str:
    """Build a SQL expression that counts the boundaries below a value using binary search."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower_sql = _build_bucket_index_sql(column, boundaries[:mid], offset)
    upper_sql = _build_bucket_index_sql(column, boundaries[mid + 1 :], offset + mid + 1)
    return f"CASE WHEN {column} <= {to_jdbc_literal(boundaries[mid])} THEN {lower_sql} ELSE {upper_sql} END"


class Splitter:
    """Divides rows into splits of at most `max_rows` rows, as far as the given columns can distinguish them."""

    def __init__(self, run_query: QueryRunner, max_rows: float):
        self._ask, self._most = run_query, max_rows

    def _histogram(
        self, column: str, filters: Sequence[str], root_bucket: HistogramBucket
    ) -> list[HistogramBucket]:
        buckets = [root_bucket] if root_bucket.n_rows else []
        for _ in range(MAX_PASSES):
            if not (
                oversized := [
                    b for b in buckets if b.n_rows > self._most and b.least < b.greatest
                ]
            ):
                break
            n_bounds = max(BOUNDARIES_PER_PASS // len(oversized), 2)
            bounds = {
                low + (high - low) * i // n_bounds
                for low, high, _ in oversized
                for i in range(n_bounds)
            }
            range_filter = any_of(
                [
                    f"{column} BETWEEN {to_jdbc_literal(b.least)} AND {to_jdbc_literal(b.greatest)}"
                    for b in oversized
                ]
            )
            bucket_sql = f"SELECT {column} AS v, {_build_bucket_index_sql(column, sorted(bounds))} AS bar FROM {{rows}}"
            sub_buckets = self._ask(
                f"SELECT MIN(v) AS lowest, MAX(v) AS highest, COUNT(*) AS n "
                f"FROM ({bucket_sql} WHERE {all_of([*filters, range_filter])}) numbered GROUP BY bar"
            )
            buckets = sorted(
                {*buckets}
                .difference(oversized)
                .union(HistogramBucket(*row) for row in sub_buckets)
            )
        return buckets

    def _joined(self, buckets: Sequence[HistogramBucket]) -> list[HistogramBucket]:
        """Merge adjacent buckets as long as they stay within the row limit."""
        merged = list(buckets[:1])
        for bucket in buckets[1:]:
            if merged[-1].n_rows + bucket.n_rows <= self._most:
                merged[-1] = HistogramBucket(
                    merged[-1].least, bucket.greatest, merged[-1].n_rows + bucket.n_rows
                )
            else:
                merged.append(bucket)
        return merged

    def pieces(
        self, columns: Sequence[str], filters: tuple[str, ...] = ()
    ) -> Iterator[Split]:
        """Yield splits that cover every row matching `filters` exactly once, including rows inserted later."""
        column, *other_columns = columns
        aggregates = f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS n, COUNT(*) AS n_all"
        [(*stats, n_total)] = self._ask(
            f"SELECT {aggregates} FROM {{rows}} WHERE {all_of(filters)}"
        )
        buckets = self._joined(
            self._histogram(column, filters, HistogramBucket(*stats))
        )
        bounds = [to_jdbc_literal(bucket.greatest) for bucket in buckets[:-1]]
        lower = [f"{column} IS NOT NULL", *(f"{column} > {bound}" for bound in bounds)]
        upper = [*([f"{column} <= {bound}"] for bound in bounds), []]
        sizes = [bucket.n_rows for bucket in buckets] or [0]
        ranges = [
            Split(size, (*filters, low, *high))
            for size, low, high in zip(sizes, lower, upper, strict=True)
        ]
        for split in (
            *ranges,
            Split(
                n_total - HistogramBucket(*stats).n_rows,
                (*filters, f"{column} IS NULL"),
            ),
        ):
            yield from (
                self.pieces(other_columns, split.conditions)
                if other_columns and split.n_rows > self._most
                else [split]
            )


def build_partition_predicates(
    run_query: QueryRunner,
    columns: Sequence[str],
    n_partitions: int,
    min_partition_rows: int = 1,
) -> list[str]:
    """Build one predicate per partition, so that every row matches exactly one and partitions are similar in size.

    Uses fewer partitions if each would otherwise have fewer than `min_partition_rows` rows.
    """
    [(n_rows,)] = run_query("SELECT COUNT(*) AS n FROM {rows}")
    n_partitions = min(n_partitions, int(n_rows) // min_partition_rows)
    if n_partitions <= 1:
        return [all_of([])]
    splits = Splitter(
        run_query, max(n_rows / (n_partitions * SPLITS_PER_READER), 1)
    ).pieces(columns)
    partition_heap: list[tuple[int, list[str]]] = [(0, []) for _ in range(n_partitions)]
    for split in sorted(splits, reverse=True):
        size, predicates = partition_heap[0]
        heapq.heapreplace(
            partition_heap,
            (size + split.n_rows, [*predicates, all_of(split.conditions)]),
        )
    return [any_of(predicates) for _, predicates in partition_heap if predicates]
