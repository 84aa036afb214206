"""Pipeline runner that checkpoints each stage to a table so interrupted runs can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ownergraph.llm.corpus import read_table
from ownergraph.sources.scratch import scratch_scope
from ownergraph.sources.tables import Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
    run_id: str | None = None,
) -> dict[str, Table]:
    """Run the stages in order on a corpus's ``documents``, saving each result as a table.

    Each table is published atomically, with its row count in the ``rows`` property. Pass the
    ``run_id`` of an interrupted run to skip its completed stages. Any other run starts from the
    corpus and adds a new version to each table.
    """
    run_id = run_id or uuid.uuid4().hex
    docs = read_table(spark, corpus_dir, "documents")
    resuming = True
    tables = {}
    for name, stage in stages:
        table = tables[name] = Table(spark, f"{output_dir}/{name}")
        resuming = resuming and table.version().properties.get("run_id") == run_id
        if not resuming:
            with scratch_scope():
                staged = table.stage(stage(spark, docs, corpus_dir))
            table.publish(staged, run_id=run_id, rows=staged.count)
            _log.info("run %s: %s kept %d documents", run_id, name, staged.count)
        docs = table.read()
    return tables
