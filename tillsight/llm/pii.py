"""PII detection and redaction using regex patterns, plus a character-level tagger for what they miss."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillsight.llm.batches import limit_arrow_batch_size, split_batches_by_bytes
from tillsight.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from tillsight.llm.tagger import Tagger

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
# No value of the four PII kinds is shorter than this.
MIN_TAGGED_CHARS = 7


def pii_spans(text: Column, tagger: Tagger | None) -> Column:
    """Return PII spans ``(kind, start, end, by_pattern)`` in code points, sorted by start, then ``PII_KINDS`` order.

    Every valid pattern match is included, even where two kinds overlap. Tagger spans that overlap no
    pattern match are added, aligned to word boundaries. Null and empty texts have no spans.
    """
    spark_type = DataType.fromDDL(SPANS_TYPE)
    arrow_type = to_arrow_type(spark_type)

    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch([texts], ["text"])])
        return pa.array(
            [
                spans
                for batch in batches
                for spans in _spans(batch["text"].to_pylist(), tagger)
            ],
            arrow_type,
        )

    return arrow_udf(detect_spans, spark_type)(make_valid_utf8(coalesce(text, lit(""))))


def _spans(texts: Sequence[str], tagger: Tagger | None) -> list[list[tuple]]:
    tagger_spans = defaultdict(list)
    for text_index, tag, start, end in tagger.spans(texts) if tagger else ():
        if end - start >= MIN_TAGGED_CHARS:
            tagger_spans[text_index].append(Span(start, tag - 1, end))
    return [
        _combine_spans(text, tagger_spans[text_index])
        for text_index, text in enumerate(texts)
    ]


def _combine_spans(text: str, tagger_spans: Sequence[Span]) -> list[tuple]:
    """Return the pattern matches plus each tagger span that does not overlap an already accepted span."""
    by_pattern = dict.fromkeys(find_pattern_spans(text), True)
    covered = np.zeros(len(text), bool)
    for start, _, end in by_pattern:
        covered[start:end] = True
    for span in tagger_spans:
        if not covered[span.start : span.end].any():
            span = _align_to_word_boundaries(text, span)
            by_pattern.setdefault(span, False)
            covered[span.start : span.end] = True
    return [
        (PII_KINDS[span.kind], span.start, span.end, by_pattern[span])
        for span in sorted(by_pattern)
    ]


def _align_to_word_boundaries(text: str, span: Span) -> Span:
    """Trim surrounding whitespace and expand the span to whole words, so that no word is partially redacted."""
    start, kind, end = span
    while start < end - 1 and text[start].isspace():
        start += 1
    while start < end - 1 and text[end - 1].isspace():
        end -= 1
    while start > 0 and text[start - 1 : start + 1].isalnum():
        start -= 1
    while end < len(text) and text[end - 1 : end + 1].isalnum():
        end += 1
    return Span(start, kind, end)


def find_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row; see ``pii_spans``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", pii_spans(col("text"), tagger).alias("spans"))


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are replaced by the placeholder of the first span. A null text stays null.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = col("text")

    def make_state(parts: Column, cursor: Column) -> Column:
        return struct(parts.alias("parts"), cursor.alias("reached"))

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            text, acc["reached"] + 1, span["start"] - acc["reached"]
        )
        with_placeholder = concat(
            acc["parts"], array(preceding_text, format_string("[%S]", span["kind"]))
        )
        parts = when(span["start"] >= acc["reached"], with_placeholder).otherwise(
            acc["parts"]
        )
        return make_state(parts, greatest(acc["reached"], span["end"]))

    def finish(acc: Column) -> Column:
        return concat(concat_ws("", acc["parts"]), substr(text, acc["reached"] + 1))

    initial_state = make_state(array().cast("array<string>"), lit(0))
    return docs.withColumn(
        "text", aggregate(pii_spans(text, tagger), initial_state, redact_span, finish)
    )
