"""Queries that run the corpus operators on a directory's full tables with production settings."""

from __future__ import annotations

import warnings
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownergraph.llm import bpe, warc
from ownergraph.llm.corpus import in_fold, read_table
from ownergraph.llm.decontamination import Decontaminator
from ownergraph.llm.language_id import LanguageIdentifier
from ownergraph.llm.language_model import score_texts
from ownergraph.llm.near_duplicates import NearDuplicateDetector
from ownergraph.llm.ngram_store import NgramStore
from ownergraph.llm.repetition import measure_repetition
from ownergraph.llm.sharding import assign_shards, assign_slots
from ownergraph.llm.surrogates import replace_personal_data
from ownergraph.sources.scratch import scratch_folder

SURROGATE_KEY_CONF = "spark.ownergraph.surrogates.secret"
NUM_SHARDS = 40
# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary()
    encoded = bpe.encode(_read_texts(spark, sf_dir), vocabulary, packed=True).drop(
        "text"
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added.

    Shard assignment depends only on the key. A null text is treated as empty, so its checksum is 0.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = _read_texts(spark, sf_dir).select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(
        assign_shards(records, NUM_SHARDS), NUM_SHARDS + 1, into="grown_shard"
    )
    return assign_slots(sharded).select(
        *records.columns, "shard", "slot", "grown_shard"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is the canonical document."""
    return NearDuplicateDetector().components(_read_texts(spark, sf_dir))


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement spans."""
    replaced = replace_personal_data(
        _read_texts(spark, sf_dir), get_surrogate_key(spark)
    )
    return replaced.withColumn("n_entities", F.size("entities").cast("long"))


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(_read_texts(spark, sf_dir)).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return Decontaminator().report(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, then read back and return the records."""
    output = output or scratch_folder(spark, "archives")
    captures = warc.pages_to_captures(
        read_table(spark, sf_dir, "pages"), datetime.now(timezone.utc)
    )
    warc.write_archives(captures, output)
    records = warc.resolve_revisits(warc.read_archives(spark, output))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and labelled spans, holding out a third from training."""
    held_out = in_fold("doc_id", 1, 3)
    model = LanguageIdentifier.fit(
        read_table(spark, sf_dir, "documents").filter(~held_out)
    )
    return model.predict(
        _read_texts(spark, sf_dir).withColumn("held_out", held_out)
    ).drop("text")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh from training."""
    docs = _read_texts(spark, sf_dir).withColumn("held_out", in_fold("doc_id", 2, 7))
    return score_texts(docs, NgramStore.count(docs.filter("not held_out"))).drop("text")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret in ``SURROGATE_KEY_CONF``, or warn and fall back to a public trial key."""
    if secret := spark.conf.get(SURROGATE_KEY_CONF, None):
        return secret.encode()
    warnings.warn(
        f"{SURROGATE_KEY_CONF} is unset, so anyone can undo the surrogates",
        stacklevel=2,
    )
    return b"a public key for trial runs"


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
