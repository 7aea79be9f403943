"""Tests for token records: round trips against the reference tokenizer, shuffled reads and corruption."""

from __future__ import annotations

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    read_source_rows,
    random_words,
)
from tillsight.errors import MissingInputError
from tillsight.llm import framing, records
from tillsight.llm.encoding import TextEncoder
from tillsight.llm.queries import WORD_TOKENIZER, token_records, tokenizer_file
from tillsight.llm.words import WordCache


def reference_token_ids(
    texts: list[str | None], name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_sample_matches_reference_tokenizer(spark, sample):
    sequences = reference_token_ids(
        [doc["text"] for doc in read_source_rows(sample, "documents")]
    )
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (i, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for i, ids in enumerate(sequences)
    ]
    assert sorted(token_records(spark, sample).collect()) == expected


@pytest.mark.parametrize(
    "name, word_by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_sequential_and_shuffled_reads(spark, tmp_path, name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's ΟΔΟΣ e\u0301 \u0301a<|endoftext|>b 12",
        random_text(20_000, 1),
        *random_words(30, 2),
    ]
    output_dir = tmp_path / "new set"
    expected = list(enumerate(reference_token_ids(texts, name)))
    encoder = TextEncoder(tokenizer_file(name), word_by_word)
    records.write_records(
        create_documents_df(spark, texts), str(output_dir), encoder, 2, n_shards=4
    )
    shards = [
        io.BytesIO(path.read_bytes()) for path in sorted(output_dir.glob("shards/*"))
    ]
    assert len(shards) == 4
    assert [
        (doc_id, ids.tolist())
        for shard in shards
        for doc_id, ids in framing.scan_shard(shard)
    ] == expected

    # Simulate a partial shard left behind by a lost executor.
    (output_dir / "shards/part-0000000-lost.records").write_bytes(b"half a record")
    index = records.order_index(records.read_index(spark, str(output_dir)), seed=7)
    actual = [
        (row.doc_id, row.ids)
        for row in records.read_records(index, str(output_dir)).collect()
    ]
    assert actual != expected == sorted(actual)
    with pytest.raises(FileExistsError):
        records.write_records(
            create_documents_df(spark, texts), str(output_dir), encoder, 2
        )


def test_word_by_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *"aZé梦Σİ1.,!?'<=> \t\n\v\x1f\x85\u00a0\u0301\u0338",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    actual = TextEncoder(tokenizer_file(WORD_TOKENIZER), word_by_word=True).encode(
        pa.array(texts)
    )
    assert [[*ids, 2] for ids in actual] == reference_token_ids(texts)


def test_read_index_rejects_incomplete_dataset(spark, tmp_path):
    with pytest.raises(MissingInputError):
        records.read_index(spark, str(tmp_path))


def test_detects_corruption_or_truncation_at_every_byte():
    record = framing.frame(-5, np.array([1, 70_000]))
    doc_id, ids = framing.decode_record(record)
    assert (doc_id, ids.tolist(), len(record)) == (-5, [1, 70_000], 12 + 9 + 8 + 4)
    for offset, byte in enumerate(record):
        # Deliberately truncate the record or flip a bit at this offset.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([byte ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(framing.CorruptRecordError):
                framing.decode_record(corrupted)


def test_word_cache_returns_correct_values_at_capacity():
    cache = WordCache(pc.binary_length, capacity=20)
    for seed in range(5):
        words = pa.array(random_words(100, seed), pa.large_binary())
        assert cache.look_up(words) == pc.binary_length(words) and len(cache) <= 20
