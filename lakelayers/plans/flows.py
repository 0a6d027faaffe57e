"""Flows: input feeds and the lazily evaluated DataFrame transformations applied to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakelayers.functions.schemas import quoted
from lakelayers.sources.feeds import Feed


class Rule(NamedTuple):
    """Part of a definition that affects a table's data. Single-column rules set `column`.

    A field declaration (`declares`) may be added at any time, but not changed afterwards.
    """

    text: str
    column: str | None = None
    declares: bool = False


@dataclass(frozen=True)
class Flow:
    """A transformation that can run in batch or streaming mode.

    `sample` is an empty stream with every step from the product's source onward applied. It
    provides the output schema, and surfaces invalid SQL before any table exists.
    """

    feeds: tuple[Feed, ...]
    transform: Callable[..., DataFrame]
    sample: DataFrame
    rules: tuple[Rule, ...] = ()

    @classmethod
    def of(cls, feed: Feed, sample: DataFrame) -> Flow:
        return cls((feed,), lambda df: df, sample)

    def then(
        self, step: Callable[[DataFrame], DataFrame], rules: Iterable[Rule] = ()
    ) -> Flow:
        return Flow(
            self.feeds,
            lambda *inputs: step(self.transform(*inputs)),
            step(self.sample),
            (*self.rules, *rules),
        )

    def union(self, other: Flow) -> Flow:
        num_feeds = len(self.feeds)

        def union_outputs(*dfs: DataFrame) -> DataFrame:
            return self.transform(*dfs[:num_feeds]).unionByName(
                other.transform(*dfs[num_feeds:])
            )

        sample = self.sample.unionByName(other.sample)
        return Flow(
            self.feeds + other.feeds, union_outputs, sample, self.rules + other.rules
        )

    def stored_in(self, table: Feed) -> Flow:
        """Return a flow that reads this flow's output back from `table`."""
        columns = [quoted(name) for name in self.sample.columns]
        return Flow((table,), lambda df: df.selectExpr(*columns), self.sample)

    def batch(self) -> DataFrame:
        return self.transform(*(feed.read() for feed in self.feeds))

    def empty_batch(self) -> DataFrame:
        """Return the batch result for empty input."""
        return self.transform(*(feed.read().limit(0) for feed in self.feeds))

    def stream(self) -> DataFrame:
        return self.transform(*(feed.read_stream() for feed in self.feeds))
