"""Load a feed into a warehouse table exactly once, enforcing all of the table's constraints.

A load first records its decision on every new line in a write-ahead log: the typed values with
either a key or the violations. It then appends to the table, quarantines the rejected lines and
finally writes its ledger. A load that has decisions but no ledger was interrupted, and the next
load recovers it by replaying those decisions before validating any new lines.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    desc,
    inline,
    lit,
    nullif,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from swapmeet.model import TABLES, Table
from swapmeet.operators.joins import prepare_lookup_table
from swapmeet.operators.scans import OrderedGroups, running_sum
from swapmeet.plans.loading import rules
from swapmeet.plans.loading.judging import judge_batches, judge_lines
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import AppendOnlyLog, RollingLog
from swapmeet.sources.scratch import materialize
from swapmeet.sources.warehouse import Warehouse

VALIDATION_RESULT_SCHEMA = (
    "problems string, violations array<struct<kind:string,subject:string>>"
)
LEDGER_SCHEMA = (
    "batch_id long, line_count long, accepted boolean, first_key long, last_key long"
)

log = logging.getLogger(__name__)


class Loader:
    """Incremental loader for one table. `parents` may supply tables from outside the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        parents: Mapping[str, DataFrame] | None = None,
    ):
        self.warehouse = warehouse
        self.table = table
        self._outside = {
            name: parents[name] for name in table.parents.intersection(parents or ())
        }

        spark = warehouse.spark
        load_dir = f"{warehouse.location}/loads/{table.name}"
        validation_schema = StructType.fromDDL(VALIDATION_RESULT_SCHEMA)
        line_schema = StructType.fromDDL("line_id long, batch_id long")
        decision_schema = StructType(
            [*line_schema, *table.schema, *validation_schema]
        ).add("sent", table.sent_schema)
        rejected_schema = StructType([*table.sent_schema, *validation_schema])
        self._decisions = AppendOnlyLog(spark, f"{load_dir}/decisions", decision_schema)
        self._refused = AppendOnlyLog(spark, f"{load_dir}/refused", rejected_schema)
        self._ledger = AppendOnlyLog(spark, f"{load_dir}/ledger", LEDGER_SCHEMA)
        # State needed from earlier loads, compacted into a few directories at any load count.
        self._judged = RollingLog(
            spark, f"{load_dir}/judged", "line_id long, key long", ["line_id"]
        )

    def load_batches(self, feed: DataFrame, orphans: DataFrame | None = None) -> None:
        """Load or reject each new batch as a whole, as if processed sequentially by `batch_id`."""
        self._load(feed, orphans, whole_batches=True)

    def load_lines(self, feed: DataFrame, orphans: DataFrame | None = None) -> None:
        """Load each new valid line, regardless of the other lines in its batch."""
        self._load(feed, orphans, whole_batches=False)

    @staticmethod
    def shared_orphans(
        loaders: Iterable[Loader], feeds: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Find the `orphans` of concurrent loads in a single join and return them by table name.

        Only initial loads are included. Incremental loads look up just their own new lines.
        """
        initial_loaders = [
            loader
            for loader in loaders
            if loader.table.parents and not loader._decisions.next_number()
        ]
        if len(initial_loaders) < 2:
            return {}
        conformed_feeds, stored = {}, {}
        for loader in initial_loaders:
            conformed_feeds[loader.table.name] = rules.conform_feed(
                feeds[loader.table.name], loader.table
            )
            stored |= loader._stored()
        orphans = materialize(
            rules.find_foreign_key_violations(conformed_feeds, stored)
        )
        return {
            name: orphans.filter(col("table_name") == name) for name in conformed_feeds
        }

    def decisions(self) -> DataFrame:
        """Return every processed line with its typed values, its key if loaded, and `problems`."""
        return self._decisions.read().drop("sent")

    def loaded(self) -> DataFrame:
        """Return the rows appended so far, each with its source `line_id`."""
        return self._keyed(self._decisions.read()).select(
            "line_id", *self.table.columns
        )

    def read_back(self) -> DataFrame:
        """Return the rows from `loaded` with their current values in the table."""
        loaded_keys = self.loaded().select("line_id", self.table.key)
        return loaded_keys.join(self.warehouse.read(self.table), self.table.key)

    def refused(self) -> DataFrame:
        """Return the quarantined lines with their raw values and violations.

        Valid lines from rejected batches are included, with no violations.
        """
        return self._refused.read()

    def violations(self) -> DataFrame:
        """Return one row per rejected line and violated rule."""
        return self.refused().select("batch_id", "line_id", inline("violations"))

    def ledger(self) -> DataFrame:
        """Return each batch's line count, whether it was fully loaded, and its key range."""
        return self._ledger.read()

    def _load(
        self, feed: DataFrame, orphans: DataFrame | None, whole_batches: bool
    ) -> None:
        feed = rules.conform_feed(feed, self.table)
        load_number = self._decisions.next_number()
        if load_number:
            self._complete(load_number - 1)
            feed = materialize(self._not_yet_judged(feed, load_number))
            if feed.isEmpty():
                log.info("The feed of %s has no new lines", self.table.name)
                return
        stored = self._stored()
        if whole_batches:
            validate = partial(
                judge_batches, closed=self.ledger() if load_number else None
            )
        else:
            validate = judge_lines
        lines, ordered_groups, max_key = run_in_parallel(
            self.warehouse.spark,
            [
                partial(validate, feed, self.table, stored, orphans=orphans),
                partial(OrderedGroups, feed, [], rules.LINE_ORDER),
                partial(self._largest_key, stored[self.table.name], load_number),
            ],
        )
        self._decisions.write(load_number, self._decide(lines, ordered_groups, max_key))
        self._carry_out(load_number, self.warehouse.append)

    def _complete(self, load_number: int) -> None:
        if self._ledger.folder(load_number) is None:
            log.warning(
                "Completing the interrupted load %d of %s", load_number, self.table.name
            )
            self._carry_out(
                load_number, partial(self.warehouse.append_missing, distinct_keys=True)
            )
        for pending_number in range(self._judged.writes.next_number(), load_number + 1):
            decisions = self._decisions.read([pending_number])
            self._judged.append(
                pending_number, decisions.withColumnRenamed(self.table.key, "key")
            )

    def _not_yet_judged(self, feed: DataFrame, load_number: int) -> DataFrame:
        # The lower bound lets the scan skip the files of older loads.
        min_line_id = feed.agg(F.min("line_id")).scalar()
        processed_ids = self._judged.read(load_number - 1).select("line_id")
        recent_ids = processed_ids.filter(col("line_id") >= min_line_id)
        return feed.join(
            prepare_lookup_table(recent_ids, feed, ["line_id"]), "line_id", "left_anti"
        )

    def _stored(self) -> dict[str, DataFrame]:
        warehouse_tables = {self.table.name, *self.table.parents} - set(self._outside)
        return {
            **self._outside,
            **{name: self.warehouse.read(TABLES[name]) for name in warehouse_tables},
        }

    def _largest_key(self, stored: DataFrame, load_number: int) -> int:
        max_assigned_key = (
            _get_column_max(self._judged.read(load_number - 1), "key")
            if load_number
            else None
        )
        if max_assigned_key is not None:
            # Larger keys can only come from a bulk append, so the scan skips most files.
            stored = stored.filter(col(self.table.key) > max_assigned_key)
        max_stored_key = _get_column_max(stored, self.table.key)
        return (max_assigned_key or 0) if max_stored_key is None else max_stored_key

    def _decide(
        self, lines: DataFrame, ordered_groups: OrderedGroups, max_key: int
    ) -> DataFrame:
        """Assign consecutive keys to accepted lines and keep the raw values of rejected lines."""
        is_accepted = col("accepted")
        numbered_lines = ordered_groups.scan(
            lines, place=running_sum(is_accepted.cast("int"))
        )
        violation_kinds = array_join(sort_array(array_distinct("violations.kind")), ",")
        # Cast last so that no shuffle carries both the raw and the typed values.
        typed_lines = rules.cast_feed_lines(numbered_lines, self.table)
        return typed_lines.withColumns(
            {
                self.table.key: when(is_accepted, max_key + col("place")),
                "problems": nullif(violation_kinds, lit("")),
                "sent": when(~is_accepted, col("sent")),
            }
        ).select(*self._decisions.schema.names)

    def _carry_out(
        self, load_number: int, append_fn: Callable[[Table, DataFrame], None]
    ) -> None:
        decisions = self._decisions.read([load_number])
        key = self.table.key
        rejected = decisions.filter(col(key).isNull()).select(
            "sent.*", "problems", "violations"
        )
        run_in_parallel(
            self.warehouse.spark,
            [
                partial(
                    append_fn,
                    self.table,
                    self._keyed(decisions).select(*self.table.columns),
                ),
                partial(self._refused.write, load_number, rejected),
            ],
        )
        ledger = decisions.groupBy("batch_id").agg(
            count("*").alias("line_count"),
            (count(key) == count("*")).alias("accepted"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
        self._ledger.write(load_number, ledger)
        log.info("Load %d of %s is complete", load_number, self.table.name)

    def _keyed(self, decisions: DataFrame) -> DataFrame:
        return decisions.filter(col(self.table.key).isNotNull())


def _get_column_max(df: DataFrame, column_name: str) -> int | None:
    """Return a column's maximum. A top-1 query avoids the shuffle that an aggregate needs."""
    top_row = df.select(column_name).orderBy(desc(column_name)).first()
    return top_row and top_row[0]
