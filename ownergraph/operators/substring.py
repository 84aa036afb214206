"""Substring matching between texts and names, implemented as an equi-join.

Testing every name against every text requires a cross join. Instead, each name is indexed by an
*anchor*: a few bytes from the middle of its longest literal segment. A text that contains the name
also contains the anchor, so looking up each byte n-gram of the text misses no matches, and only
the few candidate names per hit are checked in full. The cost is linear in the length of the texts.
If the index is too large to broadcast, only n-gram hashes are shuffled, not a text per n-gram.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownergraph.operators.joins import fits_broadcast, estimate_row_bytes
from ownergraph.sources.scratch import save

# Each name uses the widest anchor that fits. N-grams are generated only for the widths in use.
ANCHOR_WIDTHS = (8, 4, 2, 1, 0)


class SubstringIndex:
    """An index over the names in ``column`` of ``needles``, for substring matching against texts.

    With ``wildcards``, a name is treated as a ``LIKE`` pattern fragment: ``%`` matches any sequence
    of characters, ``_`` matches one, and a backslash escapes the next. Matching is case- and
    accent-sensitive and ignores word boundaries. Empty names match every text; nulls match nothing.
    """

    def __init__(self, needles: DataFrame, column: str, wildcards: bool = False):
        name = F.col(column)
        is_pattern = name.rlike(r"[%_\\]") if wildcards else F.lit(False)
        literal = (
            F.when(is_pattern, _longest_literal(name)).otherwise(name).cast("binary")
        )
        literal_length = F.length("_literal")
        width = F.coalesce(
            *[F.when(literal_length >= width, width) for width in ANCHOR_WIDTHS]
        )

        entries = (
            needles.filter(name.isNotNull())
            .withColumns(
                {
                    "_pattern": F.when(is_pattern, _like_pattern(name)),
                    "_literal": literal,
                }
            )
            .withColumn("_offset", F.shiftright(literal_length - width, 1))
            .withColumn("_anchor", F.substring("_literal", F.col("_offset") + 1, width))
        )
        saved = save(
            entries,
            size=F.sum(estimate_row_bytes(entries)),
            widths=F.collect_set(F.length("_anchor")),
        )
        self._entries = saved.rows
        self._widths = sorted(saved.metrics["widths"]) or [0]
        self.needles = saved.rows.select(*needles.columns)
        self.size_bytes = saved.metrics["size"]

    def join(
        self, texts: DataFrame, text_column: str, on: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Join each row of ``texts`` to the needles contained in its ``text_column``.

        ``on`` adds equi-join keys, mapping columns of ``texts`` to needle columns. The two sides
        must not share column names. A name that occurs several times yields one row per occurrence.
        """
        on = on or {}
        candidate_bytes = F.substring(
            "_bytes", F.col("_start") - F.col("_offset"), F.length("_literal")
        )
        # A single bigint join key halves the lookup time. The hashed columns are rechecked with
        # predicates that Spark does not add to the join key.
        ngram_key = F.xxhash64(*on.keys(), "_run")
        anchor_key = F.xxhash64(*on.values(), "_anchor")
        conditions = [
            *[
                F.col(left).between(F.col(right), F.col(right))
                for left, right in on.items()
            ],
            candidate_bytes == F.col("_literal"),
            F.col("_pattern").isNull() | F.like(text_column, "_pattern"),
        ]
        if fits_broadcast(self.size_bytes):
            ngrams = _explode_byte_ngrams(texts, text_column, self._widths)
            matches = ngrams.join(
                F.broadcast(self._entries), [ngram_key == anchor_key, *conditions]
            )
        else:
            text_id = F.xxhash64(*on.keys(), text_column)
            ngrams = _explode_byte_ngrams(
                texts.select(*on.keys(), text_column).distinct(),
                text_column,
                self._widths,
            )
            ngrams = ngrams.select(
                text_id.alias("_text_id"), "_start", ngram_key.alias("_key")
            )
            candidates = ngrams.join(self._entries, F.col("_key") == anchor_key)
            with_bytes = texts.withColumn("_bytes", F.col(text_column).cast("binary"))
            matches = with_bytes.join(
                candidates, [text_id == F.col("_text_id"), *conditions]
            )
        return matches.select(*texts.columns, *self.needles.columns)


def _explode_byte_ngrams(
    texts: DataFrame, text_column: str, widths: list[int]
) -> DataFrame:
    """Explode texts into byte n-grams (``_run``) of each width, with their ``_start`` in ``_bytes``.

    Unlike characters, bytes can be sliced in constant time at any offset.
    """
    width = F.col("_width")
    last_start = F.when(width > 0, F.length("_bytes") - width + 1)
    return (
        texts.filter(F.col(text_column).isNotNull())
        .withColumn("_bytes", F.col(text_column).cast("binary"))
        .withColumn("_width", F.explode(F.lit(widths)))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), F.greatest(last_start, F.lit(1))))
        )
        .withColumn("_run", F.substring("_bytes", F.col("_start"), width))
    )


def _longest_literal(name: Column) -> Column:
    """Return the longest segment of a name that contains no wildcards or backslashes."""
    segments = F.split(name, r"[%_\\]")
    by_length = F.transform(
        segments, lambda s: F.struct(F.octet_length(s), s.alias("text"))
    )
    return F.array_max(by_length)["text"]


def _like_pattern(name: Column) -> Column:
    """Build ``%name%``, removing backslashes before ordinary characters, which Spark rejects."""
    pattern = F.concat(F.lit("%"), name, F.lit("%"))
    return F.regexp_replace(pattern, r"(\\[%_\\])|\\", "$1")
