"""Packed sequences hold every token once, and few of them are needed."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.genetic_packing import pack, pack_documents
from tillroll.llm.packed_ids import best_fit_decreasing, packed_ids

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["one two three", "", None, "a b c d e f g h i j k l m", "one two three", "Zwölf  Boxkämpfer!\n\n" * 5, "<|endoftext|> x", "y " * 15]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 0), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id string, length int")


def own_ids(text):
    return Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids + [1]


def gapless(pieces, capacity):
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_every_document_is_cut_and_packed_whole(docs):
    rows = pack_documents(docs, WORDS, capacity=16).collect()
    gapless(rows, 16)
    for i, text in enumerate(TEXTS):
        ids = own_ids(text)
        want = [(s, ids[s : s + 16]) for s in range(0, len(ids), 16)] * (1 + (i == 0))
        got = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert got == sorted((s, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for s, x in want)
    assert sum(r.doc_id is None for r in rows) == 1


def test_shards_use_hardly_more_sequences_than_their_tokens_need(spark):
    lengths = [int(x) for x in np.random.default_rng(5).integers(30, 900, 20_000)]
    items = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id int, length int")
    rows = pack(items, 1000).collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    assert gapless(rows, 1000) <= 1.02 * sum(lengths) / 1000


def test_no_documents_give_no_sequences(docs):
    assert pack_documents(docs.limit(0), WORDS).count() == 0
    assert packed_ids(docs.limit(0), WORDS).count() == 0


def test_best_fit_takes_the_row_with_least_space():
    assert best_fit_decreasing(np.array([6, 5, 4, 4, 10]), 10).tolist() == [1, 2, 1, 2, 0]


def test_matrices_hold_every_id_with_position_resets(docs):
    rows = packed_ids(docs.coalesce(1), WORDS, capacity=16).collect()
    found = defaultdict(dict)
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 16 and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
        assert not ids[r.n_tokens :].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            found[doc].setdefault(start, []).append(ids[a:b].tolist())
    for i, text in enumerate(TEXTS):
        parts = [p for start in sorted(found[i]) for p in found[i][start][:1]]
        assert [x for p in parts for x in p] == own_ids(text)
    assert len(found[0][0]) == 2 and None in found
