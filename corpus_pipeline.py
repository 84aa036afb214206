"""Pipeline that converts raw documents to token ids for training.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages
but the last preserve the input schema. The first stage drops null, empty and very short texts, and
the second removes duplicate rows. Nulls in other columns are preserved, texts are never truncated,
and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from ownergraph.llm import bpe
from ownergraph.llm.corpus import read_table
from ownergraph.llm.decontamination import Decontaminator
from ownergraph.llm.near_duplicates import NearDuplicateDetector
from ownergraph.llm.queries import get_surrogate_key
from ownergraph.llm.repetition import drop_repetitive
from ownergraph.llm.stages import run_stages
from ownergraph.llm.surrogates import pseudonymize
from ownergraph.session import get_session
from ownergraph.sources.scratch import save


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return drop_repetitive(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return NearDuplicateDetector().drop(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return Decontaminator().drop(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values, updating ``n_chars`` where the text changes."""
    return pseudonymize(docs, get_surrogate_key(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count."""
    return bpe.encode(docs, bpe.Vocabulary()).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_surrogates", hide_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor never recomputes an earlier stage. A checkpoint is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Write each stage's result to the output folder and print its row count and location."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder to write to")
    parser.add_argument(
        "--run-id", help="names the run; give it again to resume after a stop"
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ownergraph").setLevel(logging.INFO)
    spark = get_session()
    tables = run_stages(
        spark, STAGES, arguments.input, arguments.output, arguments.run_id
    )
    for name, table in tables.items():
        print(name, table.version().properties["rows"], *table.locations())


if __name__ == "__main__":
    main()
