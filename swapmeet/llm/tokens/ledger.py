"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Each batch of changes is converted to deltas that retract a document's old count and add its new
one. These are applied to the previous totals, so no batch re-tokenizes or re-aggregates the whole
corpus. Deltas are written first and totals last. An interrupted batch resumes from its stored
deltas, and replaying a committed batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from swapmeet.functions.columns import matching_values, union_by_name, sum_columns
from swapmeet.llm.columns import broadcast_if_fits, null_safe_join, sanitize_text
from swapmeet.llm.tasks import map_column, share
from swapmeet.llm.tokens.encoding import Encoder
from swapmeet.sources.outputs import AppendOnlyLog, KeyedOutput
from swapmeet.sources.scratch import materialize

KEY_COLUMNS = ["doc_id", "tokenizer"]
GROUP = ["source", "lang", "tokenizer"]

_VALUE_COLUMNS = ["n_tokens", "source", "lang", "text_hash"]
_ENTRY_SCHEMA = "doc_id long, tokenizer string, n_tokens long, source string, lang string, text_hash long"
_CHANGE_SCHEMA = f"{_ENTRY_SCHEMA}, sequence long, deleted boolean"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


class TokenLedger:
    """Token count ledger stored in `folder`. Batch ids are consecutive from 0, as in streaming."""

    def __init__(self, spark: SparkSession, folder: str):
        self._deltas = AppendOnlyLog(
            spark, f"{folder}/deltas", f"{_ENTRY_SCHEMA}, sign int"
        )
        self._entries = KeyedOutput(
            spark, f"{folder}/documents", _ENTRY_SCHEMA, KEY_COLUMNS
        )
        self._totals = AppendOnlyLog(spark, f"{folder}/totals", _TOTALS_SCHEMA)

    def next_batch(self) -> int:
        return self._totals.next_number()

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return `n_documents` and `n_tokens` per group as of a batch (default: the latest)."""
        return self._totals.read(
            [self.next_batch() - 1 if batch_id is None else batch_id]
        )

    def deltas(self, batch_id: int) -> DataFrame:
        """Return the entries that a batch added (`sign` 1) and retracted (`sign` -1)."""
        return self._deltas.read([batch_id])

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes idempotently. Suitable for `foreachBatch`.

        A change upserts `n_tokens`, `source` and `lang` for a (`doc_id`, `tokenizer`) key, or
        deletes it if `deleted` is true. For each key, the change with the highest `sequence` wins;
        ties prefer a delete, then the larger count. Duplicate rows therefore count once. Deleting a
        missing key is a no-op. Null keys are valid, a null count is treated as 0, and missing
        columns default to null. Groups with no documents are dropped. Empty batches are still
        committed, and other columns are ignored.
        """
        if not self._is_due(batch_id):
            return
        self._deltas.write(
            batch_id,
            _compute_signed_deltas(
                _get_latest_changes(changes), self._entries.read(batch_id - 1)
            ),
        )
        deltas = self.deltas(batch_id)

        latest_values = [max_by(name, "sign").alias(name) for name in _VALUE_COLUMNS]
        is_deleted = (F.max("sign") < 0).alias("deleted")
        self._entries.merge(
            batch_id, deltas.groupBy(*KEY_COLUMNS).agg(*latest_values, is_deleted)
        )

        increments = deltas.select(*GROUP, "sign", col("sign") * col("n_tokens"))
        totals = self.totals(batch_id - 1).union(increments).groupBy(*GROUP)
        totals = totals.agg(*sum_columns(["n_documents", "n_tokens"])).filter(
            "n_documents > 0"
        )
        self._totals.write(batch_id, totals)

    def synchronize(
        self, docs: DataFrame, batch_id: int, tokenizer_file: str | None = None
    ) -> None:
        """Commit a batch that syncs one tokenizer's entries with the `docs` snapshot.

        Only new and changed documents are tokenized, each in full. Null text counts as 0 tokens.
        """
        if not self._is_due(batch_id):
            return
        encoder = Encoder(tokenizer_file)
        compare_cols = ["doc_id", "source", "lang", "text_hash"]
        current = docs.select("doc_id", "source", "lang", "text")
        current = current.withColumn("text_hash", xxhash64("text"))
        existing = self._entries.read(batch_id - 1).filter(
            col("tokenizer") == encoder.version
        )
        changes = []
        if not existing.isEmpty():
            snapshot = materialize(current.select(*compare_cols))
            deletes = null_safe_join(
                existing, snapshot.select("doc_id"), ["doc_id"], "left_anti"
            )
            changes.append(deletes.withColumn("deleted", lit(True)))
            changed_docs = null_safe_join(
                snapshot, existing.select(*compare_cols), compare_cols, "left_anti"
            )
            changed_docs = broadcast_if_fits(
                materialize(changed_docs.select("doc_id").distinct())
            )
            current = null_safe_join(current, changed_docs, ["doc_id"], "left_semi")

        broadcast_encoder = share(docs.sparkSession, encoder)
        upserts = map_column(
            current,
            [*compare_cols, lit(encoder.version).alias("tokenizer")],
            sanitize_text(),
            lambda texts: [broadcast_encoder.value.encode(texts).value_lengths()],
            "n_tokens long",
        )
        self.commit(union_by_name([upserts, *changes]), batch_id)

    def _is_due(self, batch_id: int) -> bool:
        if batch_id != 0 and self._totals.folder(batch_id - 1) is None:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {self.next_batch() - 1}"
            )
        return self._totals.folder(batch_id) is None


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest values for each key as a `new` struct, which is null for a delete."""
    input_cols = {
        name: col(name)
        for name in _CHANGE_SCHEMA.split()[::2]
        if name in changes.columns
    }
    conformed = changes.select(
        *[
            input_cols.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(_CHANGE_SCHEMA)
        ]
    ).fillna({"n_tokens": 0, "deleted": False})
    latest = F.max(
        struct("sequence", "deleted", struct(*_VALUE_COLUMNS).alias("values"))
    )
    return conformed.groupBy(*KEY_COLUMNS).agg(
        when(~latest["deleted"], latest["values"]).alias("new")
    )


def _compute_signed_deltas(changes: DataFrame, entries: DataFrame) -> DataFrame:
    existing = entries.select(*KEY_COLUMNS, struct(*_VALUE_COLUMNS).alias("old"))
    deltas = matching_values(
        (isnotnull(name), col(name).withField("sign", lit(sign)))
        for name, sign in (("old", -1), ("new", 1))
    )
    joined = null_safe_join(changes, existing, KEY_COLUMNS, "left")
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *KEY_COLUMNS, inline(deltas)
    )
