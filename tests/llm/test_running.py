"""Tests for resuming a run from checkpointed stages and writing job output from the CLI."""

import pyarrow.parquet as pq
import pytest

from ownergraph.llm import cli
from ownergraph.llm.stages import run_stages
from tests.llm.support import documents, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, [prose(1, 20), None, prose(2, 5) * 4])
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_completed_stages_are_skipped_only_for_same_run_id(spark, corpus, tmp_path):
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, input_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    def failing_stage(spark, docs, input_dir):
        raise InterruptedError

    stages = [
        make_filter_stage("with_text", "text is not null"),
        make_filter_stage("first", "doc_id = 0"),
    ]
    with pytest.raises(InterruptedError):
        run_stages(
            spark, [stages[0], ("first", failing_stage)], corpus, tmp_path, "monday"
        )

    tables = run_stages(spark, stages, corpus, tmp_path, "monday")
    assert started_stages == ["with_text", "first"]
    assert [table.version().properties["rows"] for table in tables.values()] == [2, 1]

    run_stages(spark, stages, corpus, tmp_path)
    assert started_stages == ["with_text", "first"] * 2


def test_cli_prints_output_path(corpus, tmp_path, capsys):
    cli.main(["repetition_quality", "--input", corpus, "--output", str(tmp_path)])
    result = pq.read_table(capsys.readouterr().out.strip()).sort_by("doc_id")
    assert result["kept"].to_pylist() == [True, False, False]
