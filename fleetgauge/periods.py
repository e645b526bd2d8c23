"""Time ranges required by a job, used by readers to prune data outside them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, timestamp_literal, period_index

Span = tuple[datetime, datetime]


def _within_any_span(timestamp: Column, spans: Sequence[Span]) -> Column:
    if len(spans) > 1:
        mid = len(spans) // 2
        return _within_any_span(timestamp, spans[:mid]) | _within_any_span(
            timestamp, spans[mid:]
        )
    predicate = F.lit(bool(spans))
    for first, last in spans:
        if first > datetime.min:
            predicate &= timestamp >= timestamp_literal(first)
        if last < datetime.max:
            predicate &= timestamp <= timestamp_literal(last)
    return predicate


@dataclass(frozen=True)
class Period:
    """Non-overlapping time spans in ascending order, each with inclusive bounds."""

    spans: tuple[Span, ...]

    @classmethod
    def between(
        cls, first: datetime = datetime.min, last: datetime = datetime.max
    ) -> Self:
        return cls.covering([(first, last)])

    @classmethod
    def covering(cls, spans: Iterable[Span]) -> Self:
        """Build a period from `spans`, merging those on the same or adjacent days."""
        merged: list[Span] = []
        for first, last in sorted(spans):
            if merged and (first.date() - merged[-1][1].date()).days <= 1:
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    @classmethod
    def of(cls, df: DataFrame, first: str, last: str | None = None) -> Self:
        """Build a period covering the `first` timestamp column, or each row's span from `first` to `last`.

        Collects one row per day to the driver.
        """
        daily_bounds = df.groupBy(F.col(first).cast("date")).agg(
            F.min(first), F.max(last or first)
        )
        return cls.covering(
            (start, end) for day, start, end in daily_bounds.collect() if day
        )

    @classmethod
    def hours_of(cls, df: DataFrame, column: str) -> Self:
        """Like `of`, but with one span per hour, so a late-arriving row does not add the intervening hours."""
        hourly_bounds = df.groupBy(period_index(F.col(column), HOUR)).agg(
            F.min(column), F.max(column)
        )
        return cls(
            tuple(
                sorted(
                    (first, last) for _, first, last in hourly_bounds.collect() if first
                )
            )
        )

    def __or__(self, other: Self) -> Self:
        merged: list[Span] = []
        for first, last in sorted((*self.spans, *other.spans)):
            if merged and first <= merged[-1][1]:
                first = merged[-1][0]
                last = max(merged.pop()[1], last)
            merged.append((first, last))
        return type(self)(tuple(merged))

    def __and__(self, other: Self) -> Self:
        overlaps = (
            (max(left[0], right[0]), min(left[1], right[1]))
            for left in self.spans
            for right in other.spans
        )
        return type(self)(
            tuple((first, last) for first, last in overlaps if first <= last)
        )

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Return a period with each span starting `before` seconds earlier and ending `after` seconds later."""
        start_padding = timedelta(seconds=before)
        end_padding = timedelta(seconds=after)
        return self.covering(
            (first - start_padding, last + end_padding) for first, last in self.spans
        )

    def and_later(self) -> Self:
        """Return a period with the same start and no upper bound."""
        return self.covering((first, datetime.max) for first, _ in self.spans)

    def and_earlier(self) -> Self:
        """Return a period with the same end and no lower bound."""
        return self.covering((datetime.min, last) for _, last in self.spans)

    def overlaps(self, span: Span) -> bool:
        return any(first <= span[1] and span[0] <= last for first, last in self.spans)

    def touches(self, day: date) -> bool:
        return any(first.date() <= day <= last.date() for first, last in self.spans)

    def keep(self, df: DataFrame, column: str | None) -> DataFrame:
        """Filter rows to the period using predicate pushdown. Tables without a timestamp column are not filtered."""
        return (
            df
            if column is None or self == ALL_TIME
            else df.where(_within_any_span(F.col(column), self.spans))
        )


ALL_TIME = Period.between()
