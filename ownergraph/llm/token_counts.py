"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so changes never rescan the corpus: an insert adds a document's count, a delete
subtracts it, and an update does both. Each batch is pre-aggregated to one row per group before the
shuffle and committed together with its identifier, which makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.llm import bpe
from ownergraph.sources.tables import MERGE_AT_PATHS, Batch, Table

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_METRIC_COLUMNS = ["n_docs", "n_tokens"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(
    docs: DataFrame, vocabulary: bpe.Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` for the full text (0 if null or empty) and the ``tokenizer`` name."""
    encoded = bpe.encode(docs, vocabulary, text_col, packed=True)
    return encoded.drop("token_ids").withColumn("tokenizer", F.lit(vocabulary.name))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents. ``counts`` needs ``GROUP_COLUMNS`` and ``n_tokens``."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from their original counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose token count or group changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Persisted token totals, updated in atomic batches by one writer at a time.

    A null source, language or tokenizer forms its own group, and a null count is treated as 0. Each
    batch is applied exactly once, but its rows are not deduplicated. Batches may arrive out of
    order: a delete that precedes its insert shows as a negative total until the insert arrives.
    Empty batches leave the totals unchanged, and extra columns are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, folder)

    def commit(self, changes: DataFrame, batch: Batch) -> bool:
        """Apply ``changes`` atomically. Return False if ``batch`` was already applied.

        Streaming callers pass ``Batch(name, epoch)`` from ``foreachBatch``.
        """
        if self._table.has_applied(batch):
            return False
        if len(self._table.locations()) >= MERGE_AT_PATHS:
            self._table.replace(self.totals())
        self._table.append(_aggregate_deltas(changes), batch)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group, omitting groups whose deltas net to zero."""
        if not self._table.exists():
            return self._table.spark.createDataFrame([], _TOTALS_SCHEMA)
        return _aggregate_deltas(self._table.read())

    def subtotals(self) -> DataFrame:
        """Return totals plus per-tokenizer subtotals, flagged by ``all_sources`` and ``all_langs``."""
        grouping_sets = [
            ["tokenizer", *cols]
            for cols in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(
                *[F.sum(name).alias(name) for name in _METRIC_COLUMNS],
                (F.grouping("source") == 1).alias("all_sources"),
                (F.grouping("lang") == 1).alias("all_langs"),
            )
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *[F.col(name).cast("string") for name in GROUP_COLUMNS],
        F.lit(sign).cast("long").alias("n_docs"),
        (sign * F.coalesce("n_tokens", F.lit(0)).cast("long")).alias("n_tokens"),
    )


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )
    return sums.filter("n_docs != 0 or n_tokens != 0")
