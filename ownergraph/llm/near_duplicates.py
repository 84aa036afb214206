"""Near-duplicate document detection using the Jaccard similarity of word shingle sets.

Identical shingle sets are deduplicated first. ``chosen_path`` then builds candidate blocks from
MinHash signatures. Only the candidates' texts are read again, and ``exact_links`` verifies the
matches against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.graph.components import relabel_vertices
from ownergraph.llm.arrays import pack, pack_rows
from ownergraph.llm.chosen_path import PathTreeConfig, build_candidate_blocks
from ownergraph.llm.corpus import filter_by_keys, row_key
from ownergraph.llm.exact_links import SliceSize, find_verified_components
from ownergraph.llm.shingles import ShingleSets
from ownergraph.llm.tasks import Columns, add_columns
from ownergraph.operators.joins import skew_join
from ownergraph.operators.partitions import coalesce_output
from ownergraph.sources.scratch import materialize, materialize_and_clean, save


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose Jaccard similarity is at least ``trees.min_percent`` percent.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_words`` words becomes a single shingle; long texts are never truncated. Null and blank
    texts have an empty shingle set and match nothing, not even identical texts. Each row is a
    separate document, even when ids repeat. Empty input gives an empty result. Only the id and text
    columns are read, so the names and null values of other columns do not matter.
    """

    shingle_words: int = 5
    trees: PathTreeConfig = PathTreeConfig()
    slice_size: SliceSize = SliceSize()
    id_column: str = "doc_id"
    text: str = "text"

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

        ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
        equals the row's id. A null id is chosen only if the component has no non-null id.
        """
        return self._grouped(docs).select(
            F.col("row.id").alias(self.id_column),
            "n_shingles",
            F.col("first.id").alias("component_id"),
            F.col("row.id").eqNullSafe(F.col("first.id")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row with the smallest id per component, preserving all columns."""
        grouped = self._grouped(docs).filter("n_shingles > 0")
        key = row_key(self.id_column, self.text)
        key_counts = grouped.groupBy(
            "row", (F.col("row") == F.col("first")).alias("wins")
        ).count()
        duplicate_keys = materialize(
            coalesce_output(key_counts.filter("not wins or count > 1"))
        )
        unique_docs = filter_by_keys(
            docs, key, save(duplicate_keys.select("row")), "left_anti"
        )
        tied_keys = save(duplicate_keys.filter("wins").select("row"))
        if not tied_keys.count:
            return unique_docs
        tied_docs = filter_by_keys(docs, key, tied_keys, "left_semi")
        return unique_docs.union(tied_docs.dropDuplicates([self.id_column, self.text]))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` key, its ``n_shingles`` and its canonical row key, ``first``."""
        key = row_key(self.id_column, self.text)
        texts = docs.select(key.alias("row"), F.col(self.text).alias("text"))

        def assign_canonical_rows() -> DataFrame:
            sketches = materialize(self._sketch(texts))
            min_row = F.min(
                F.struct(F.col("row.id").isNull().alias("unnamed"), "row")
            ).alias("first")
            by_digest = sketches.filter("n_shingles > 0").groupBy("id")
            sets = materialize(
                coalesce_output(
                    by_digest.agg(min_row, F.first("signature").alias("signature"))
                )
            )

            labeled = sets.select("id", "first", F.col("id").alias("class"))
            labeled = relabel_vertices(
                labeled, "class", self._link(sets, texts), "component"
            )
            canonical_rows = labeled.groupBy("class").agg(F.min("first").alias("first"))
            canonical_by_set = skew_join(labeled.drop("first"), canonical_rows, "class")
            return skew_join(
                sketches.drop("signature"), canonical_by_set, "id", "left"
            ).select("row", "n_shingles", F.coalesce("first.row", "row").alias("first"))

        return materialize_and_clean(docs.sparkSession, assign_canonical_rows)

    def _link(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``component`` of each matched set, using the text of its ``first`` row."""
        blocks = materialize_and_clean(
            sets.sparkSession,
            lambda: coalesce_output(build_candidate_blocks(sets, self.trees)),
        )
        candidate_keys = sets.join(
            blocks.select("id").distinct(), "id", "left_semi"
        ).select("first.row")
        candidates = filter_by_keys(
            texts, F.col("row"), save(coalesce_output(candidate_keys)), "left_semi"
        )
        full_sets = materialize(self._full_sets(candidates).dropDuplicates(["id"]))
        return find_verified_components(
            blocks, full_sets, self.trees.min_percent, self.slice_size
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        def compute_sketches(column: pa.Array) -> Columns:
            sets = ShingleSets.of(column, self.shingle_words)
            signatures = sets.signatures(self.trees.tokens)
            return pack_rows(sets.digests()), sets.sizes, pack_rows(signatures)

        schema = "id binary, n_shingles long, signature binary"
        return add_columns(texts, "text", compute_sketches, schema).drop("text")

    def _full_sets(self, texts: DataFrame) -> DataFrame:
        def compute_shingles(column: pa.Array) -> Columns:
            sets = ShingleSets.of(column, self.shingle_words)
            return pack_rows(sets.digests()), sets.sizes, pack(sets.hashes, sets.bounds)

        schema = "id binary, n_shingles long, shingles binary"
        return add_columns(texts.select("text"), "text", compute_shingles, schema).drop(
            "text"
        )
