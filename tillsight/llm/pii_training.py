"""Train the PII tagger from labelled spans."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from tillsight.llm.batches import map_text_batches
from tillsight.llm.frames import bounded_sample, stored
from tillsight.llm.pii_patterns import DIGITS, PII_KINDS, Span, find_pattern_spans
from tillsight.llm.tagger import Tagger, encode_symbols

WINDOW = 96
SAMPLES_PER_CLASS = 1500
EXCERPT_COLUMNS = "focus string, text string, tags binary, start int, end int"
# Negative example classes: plain text and non-PII numbers.
PLAIN, NUMBER = "plain", "number"
# Templates for PII formats that the patterns miss, and for non-PII numbers. Each # is a digit placeholder.
NUMBER_FORMS = {
    "ip": ("###[.]##[.]###[.]#", "##.###.#[.]###"),
    "card": ("#### #### #### ####", "####-####-####-####", "#### ###### #####"),
    "phone": ("(###) ###-####", "###-###-####", "+## ## #### ####", "+###########"),
    PLAIN: "# ## ### #### ###### #.# #.##.# ##,### ##:## ####-##-## ####-#### (####) [##]".split(),
}
EMAIL_FORMS = (("[at]", "[dot]"), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "."))


def train_tagger(
    docs: DataFrame,
    spans_col: str | None = None,
    examples_per_class: int = 500,
    hidden_size: int = 8,
    embedding_dim: int = 6,
    steps: int = 800,
    seed: int = 0,
) -> Tagger | None:
    """Train a tagger on texts and their labelled spans. Return ``None`` if there are no spans to learn from.

    ``spans_col`` names a column of ``(kind, start, end)`` arrays. By default, labels come from the patterns, with
    the Luhn check for cards disabled. Training uses short excerpts, sampled by hash: at most
    ``examples_per_class`` for each PII kind, for non-PII numbers and for plain text. Each excerpt is also
    augmented with another common format, so that the tagger generalises beyond the patterns.
    """
    label_cols = (
        [] if spans_col is None else [coalesce(spans_col, array()).alias("spans")]
    )
    texts = docs.select(make_valid_utf8("text").alias("text"), *label_cols).filter(
        col("text") != ""
    )
    excerpts = stored(
        map_text_batches(texts, _extract_excerpts, EXCERPT_COLUMNS).distinct()
    )
    class_dfs = (
        excerpts.filter(col("focus") == label) for label in (*PII_KINDS, NUMBER, PLAIN)
    )
    sample = [
        row
        for df in class_dfs
        for row in bounded_sample(df, df.columns, examples_per_class, seed).collect()
    ]
    if not any(row.focus in PII_KINDS for row in sample):
        return None
    return _fit_tagger(sample, hidden_size, embedding_dim, steps, seed)


def _fit_tagger(
    excerpts: Sequence[Row], hidden_size: int, embedding_dim: int, steps: int, seed: int
) -> Tagger:
    """Train on a class-balanced sample of windows, oversampling rare classes."""
    rng = random.Random(seed)
    class_groups = [list(group) for _, group in groupby(excerpts, itemgetter(0))]
    sampled = (
        excerpt
        for group in class_groups
        for excerpt in rng.choices(group, k=SAMPLES_PER_CLASS)
    )
    texts, tags = zip(
        *(window for excerpt in sampled for window in _windows(excerpt, rng))
    )
    symbols = encode_symbols("".join(texts)).reshape(-1, WINDOW)
    tags = np.frombuffer(b"".join(tags), np.uint8).reshape(-1, WINDOW)
    return Tagger.train(
        symbols, tags, len(PII_KINDS) + 1, hidden_size, embedding_dim, steps, seed
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Sequence:
    """Extract each text's context around every PII span, one non-PII number and one pseudo-random position."""
    excerpts = []
    for row in batch.to_pylist():
        text, spans = "\0" * WINDOW + row["text"] + "\0" * WINDOW, _labelled_spans(row)
        tags = bytearray(len(text))
        for start, kind, end in spans:
            tags[WINDOW + start : WINDOW + end] = bytes([kind + 1]) * (end - start)
        sampled_pos = WINDOW + zlib.crc32(text[-2 * WINDOW :].encode()) % len(
            row["text"]
        )
        word_start = text.rfind(" ", 0, sampled_pos) + 1 or WINDOW
        digit_positions = [
            pos for pos in map(text.find, DIGITS) if pos >= 0 and not tags[pos]
        ]
        targets = [
            (PII_KINDS[kind], WINDOW + start, WINDOW + end)
            for start, kind, end in spans
            if end - start <= WINDOW
        ]
        targets += [
            *((NUMBER, pos, pos) for pos in digit_positions[:1]),
            (PLAIN, word_start, word_start),
        ]
        for label, start, end in targets:
            context = slice(start - WINDOW, end + WINDOW)
            excerpts.append(
                (
                    label,
                    text[context],
                    bytes(tags[context]),
                    WINDOW,
                    WINDOW + end - start,
                )
            )
    return list(map(list, zip(*excerpts)))


def _labelled_spans(row: dict) -> list[Span]:
    """Return the row's in-bounds spans of known kinds, or the pattern matches if it has no ``spans`` column."""
    if "spans" not in row:
        return list(find_pattern_spans(row["text"], check_digit=False))
    well_formed = (
        span
        for span in row["spans"]
        if span and span["kind"] in PII_KINDS and None not in span.values()
    )
    spans = (
        Span(span["start"], PII_KINDS.index(span["kind"]), span["end"])
        for span in well_formed
    )
    return [span for span in spans if 0 <= span.start < span.end <= len(row["text"])]


def _windows(excerpt: Row, rng: random.Random) -> Iterator[tuple[str, bytes]]:
    """Yield an original and an augmented training window, each with the excerpt's target span at a random offset."""
    label, text, tags, start, end = excerpt
    tag = bytes([PII_KINDS.index(label) + 1 if label in PII_KINDS else 0])
    for value in (text[start:end], _augment_value(label, text[start:end], rng)):
        window_start = start - rng.randint(0, max(WINDOW - len(value), 0))
        window = slice(window_start, window_start + WINDOW)
        yield (text[:start] + value + text[end:])[window], (
            tags[:start] + tag * len(value) + tags[end:]
        )[window]


def _augment_value(label: str, value: str, rng: random.Random) -> str:
    if label == "email":
        (local_part, _, domain), (at, dot) = value.rpartition("@"), rng.choice(
            EMAIL_FORMS
        )
        return local_part + at + domain.replace(".", dot) if local_part else value
    if label == NUMBER:
        return value
    number = re.sub("#", lambda _: rng.choice(DIGITS), rng.choice(NUMBER_FORMS[label]))
    return number + " " if label == PLAIN else number
