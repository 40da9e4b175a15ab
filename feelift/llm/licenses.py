"""Detect licence notices with an exact set-similarity join between text blocks and templates.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008), using template containment as the similarity measure.
Words are ordered by ascending corpus frequency. Three filters then prune only those pairs that cannot reach
the template's required overlap:

- length filter: the block has fewer distinct template words than required;
- prefix filter: the two sets are disjoint once their ``required - 1`` most frequent words are removed;
- positional filter: too few words remain after the last word shared by those prefixes.

Only built-in DataFrame functions run on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_size,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from feelift.llm.license_templates import TEMPLATES, LicenseTemplate
from feelift.llm.text import split_lowercase_words, whole_text
from feelift.sources.scratch import stage

_INDEX_ENTRY_SCHEMA = (
    "template int, stride int, token bigint, template_place int, template_tokens array<bigint>, required int, "
    "label string, phrase array<string>"
)


class LicenseScan:
    """Find licence notices in a corpus. Each text is tokenised once, when the scan is constructed.

    Each template is compared with sliding windows (blocks) of ``2 * stride`` words, starting every ``stride``
    words. Any passage of the template's length therefore fits within a block, regardless of line wrapping.

    Null or empty text has no words. Each input row gets its own result, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input produces empty output. Each text is tokenised
    entirely in memory, regardless of its length.
    """

    def __init__(
        self, documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
    ) -> None:
        if not templates:
            raise ValueError("need at least one template")
        self._templates = templates
        vocabulary = {word for template in templates for word in template.words}
        # Out-of-vocabulary words cannot affect containment, so replace them with nulls to preserve positions.
        words = transform(
            split_lowercase_words(whole_text()),
            lambda word: when(word.isin(*vocabulary), word),
        )
        self._documents = stage(
            documents.select(
                monotonically_increasing_id().alias("row_id"),
                "doc_id",
                words.alias("words"),
            ),
            "template-words",
        )
        occurrences = self._documents.select(explode("words").alias("word")).dropna()
        word_counts = dict(occurrences.groupBy("word").count().collect())
        self._rarest_first = sorted(
            vocabulary, key=lambda word: (word_counts.get(word, 0), word)
        )

    def matches(self) -> DataFrame:
        """Return one row for each block and template whose containment reaches the template's threshold.

        Columns: ``doc_id``, ``block_start`` (0-based word offset), ``template`` (an index into the
        templates), ``label``, ``containment`` and ``places``. For exact-phrase templates, ``places`` lists the
        word offsets of the phrase, each reported for only one block. It is null for other templates.
        """
        return self._matches().drop("row_id")

    def per_document(self) -> DataFrame:
        """Aggregate matches into one row per document.

        ``n_verbatim`` counts verbatim template occurrences, ``first_word`` and ``last_word`` are their minimum
        and maximum start offsets (null if none), and ``verbatim_labels`` lists their labels. ``labels`` also includes
        non-verbatim matches, and ``score`` is the highest containment for any of those labels, or 0 if none.
        """
        is_verbatim = col("template").isin(
            [i for i, template in enumerate(self._templates) if template.verbatim]
        )
        positions = when(is_verbatim, col("places"))
        superseded_by = _typed_literal(
            [template.superseded_by for template in self._templates],
            "array<array<string>>",
        )
        match_stats = (
            self._matches()
            .filter("places IS NULL OR size(places) > 0")
            .groupBy("row_id")
            .agg(
                F.sum(array_size(positions)).alias("n_verbatim"),
                F.min(array_min(positions)).alias("first_word"),
                F.max(array_max(positions)).alias("last_word"),
                collect_set(when(is_verbatim, col("label"))).alias("verbatim_labels"),
                collect_set(struct("template", "label", "containment")).alias("hits"),
            )
            .withColumn(
                "hits",
                F.filter(
                    "hits",
                    lambda hit: ~arrays_overlap(
                        superseded_by[hit.template], "hits.label"
                    ),
                ),
            )
            .withColumns(
                {
                    "labels": array_distinct("hits.label"),
                    "score": array_max("hits.containment"),
                }
            )
        )
        doc_lengths = self._documents.select(
            "row_id", "doc_id", size("words").cast("long").alias("n_words")
        )
        return doc_lengths.join(match_stats, "row_id", "left").select(
            "doc_id",
            "n_words",
            zeroifnull("n_verbatim").alias("n_verbatim"),
            "first_word",
            "last_word",
            *(
                sort_array(coalesce(name, array())).alias(name)
                for name in ("verbatim_labels", "labels")
            ),
            zeroifnull("score").alias("score"),
        )

    def _matches(self) -> DataFrame:
        strides = sorted({template.stride for template in self._templates})
        probes = reduce(DataFrame.unionByName, map(self._block_prefixes, strides))
        group_cols = ["row_id", "doc_id", "block_start", "stride", "block", "tokens"]
        group_cols += ["template", "template_tokens", "required", "label", "phrase"]
        suffix_bound = expr(
            "least(size(tokens) - block_place, size(template_tokens) - template_place) - 1"
        )
        candidates = (
            probes.join(broadcast(self._template_prefixes()), ["stride", "token"])
            .filter("block_place <= size(tokens) - required")
            .groupBy(*group_cols)
            .agg((count("*") + F.min(suffix_bound)).alias("reachable"))
            .filter("reachable >= required")
        )
        overlap = size(array_intersect("tokens", "template_tokens"))
        offsets = expr(
            "filter(sequence(0, stride - 1), at -> slice(block, at + 1, size(phrase)) = phrase)"
        )
        return candidates.filter(overlap >= col("required")).select(
            "row_id",
            "doc_id",
            "block_start",
            "template",
            "label",
            (overlap / size("template_tokens")).alias("containment"),
            when(
                isnotnull("phrase"),
                transform(offsets, lambda pos: pos + col("block_start")),
            ).alias("places"),
        )

    def _tokens(self, words: Iterable[str]) -> list[int]:
        """Encode the distinct words as sorted token ids: their 1-based ranks by ascending corpus frequency."""
        return sorted(self._rarest_first.index(word) + 1 for word in set(words))

    def _prefix(self, template: LicenseTemplate) -> list[int]:
        """Return the template's rarest tokens. Every matching block contains at least one of them."""
        tokens = self._tokens(template.words)
        return tokens[: len(tokens) - template.required + 1]

    def _template_prefixes(self) -> DataFrame:
        entries = [
            {
                "template": template_index,
                "stride": template.stride,
                "token": token,
                "template_place": position,
                "template_tokens": self._tokens(template.words),
                "required": template.required,
                "label": template.label,
                "phrase": (
                    template.words if template.verbatim or template.in_order else None
                ),
            }
            for template_index, template in enumerate(self._templates)
            for position, token in enumerate(self._prefix(template))
        ]
        single_row_df = self._documents.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(
            inline(_typed_literal(entries, f"array<struct<{_INDEX_ENTRY_SCHEMA}>>"))
        )

    def _block_prefixes(self, stride: int) -> DataFrame:
        """Return one row per prefix token of each block that passes the length filter for a template of this stride."""
        templates = [
            template for template in self._templates if template.stride == stride
        ]
        min_overlap = min(template.required for template in templates)
        prefix_words = {
            self._rarest_first[token - 1]
            for template in templates
            for token in self._prefix(template)
        }

        def contains_prefix_word(words: Column) -> Column:
            return exists(words, lambda word: word.isin(*prefix_words))

        vocabulary = _typed_literal(self._rarest_first, "array<string>")
        starts = sequence(lit(1), greatest(size("words"), lit(1)), lit(stride))
        blocks = transform(starts, lambda start: F.slice("words", start, 2 * stride))
        tokens = transform(
            array_distinct(array_compact("block")),
            lambda word: array_position(vocabulary, word),
        )
        return (
            self._documents.filter(contains_prefix_word(col("words")))
            .select("row_id", "doc_id", posexplode(blocks).alias("number", "block"))
            .filter(contains_prefix_word(col("block")))
            .withColumn("tokens", sort_array(tokens))
            .filter(size("tokens") >= min_overlap)
            .select(
                "row_id",
                "doc_id",
                (col("number").cast("long") * stride).alias("block_start"),
                lit(stride).alias("stride"),
                "block",
                "tokens",
                posexplode("tokens").alias("block_place", "token"),
            )
            .filter(col("block_place") <= size("tokens") - min_overlap)
        )


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
