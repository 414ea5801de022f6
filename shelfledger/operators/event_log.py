"""The event log and the derived views that most jobs use as input."""

from functools import cached_property

from pyspark.sql import Column, DataFrame

from shelfledger.operators import fold, validation
from shelfledger.operators.running import OrderedGroups


class EventLog:
    """Wraps the raw event log, including invalid events."""

    def __init__(self, raw_events: DataFrame) -> None:
        self.logged = raw_events

    @cached_property
    def events(self) -> DataFrame:
        """The valid events, with defaults filled in."""
        return validation.filter_valid_events(self.logged)

    @property
    def rejects(self) -> DataFrame:
        """The invalid events, each with its rejection reason."""
        return validation.rejected(self.logged)

    @property
    def now(self) -> Column:
        """The latest ingestion timestamp of any event, valid or not, as a scalar subquery.

        Reports use it as the current time so that reruns on the same log are deterministic.
        """
        return self.logged.selectExpr("max(ingest_ts)").scalar()

    @cached_property
    def groups(self) -> OrderedGroups:
        """The partitioning of keys across tasks. Derived from unvalidated rows so that only two columns are read."""
        return OrderedGroups(self.logged)

    @cached_property
    def sums(self) -> str:
        """The data type for summing quantities. Derived from unvalidated rows so that only one column is read."""
        return fold.choose_sum_type(self.logged)

    def levels(self) -> DataFrame:
        """Return each key's stock level after applying all of its events."""
        return fold.stock_levels(self.events, self.groups, self.sums)

    def ledger(self) -> DataFrame:
        """Return every valid event with its effect on its key's stock level."""
        return fold.ledger(self.events, self.groups, self.sums)

    def sliced_ledger(self) -> DataFrame:
        """Return the ledger still partitioned by ``groups``, so that further running aggregates need no shuffle."""
        return fold.ledger(self.groups.sliced(self.events), self.groups, self.sums)
