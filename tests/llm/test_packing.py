import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientele.llm.packing import pack, pack_documents, packed_sequences, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 40), max_size=30))
def test_plan_places_every_piece_once_without_gaps(counts):
    filled = {}
    for length, first, last, each, sequence, place in plan_sequences(counts, 60):
        for i in range(last - first + 1):
            filled.setdefault(sequence + i // each, []).append((place + i % each * length, length))
    placed = [n for places in filled.values() for _, n in places]
    assert sorted(placed) == sorted(n for n, c in counts.items() for _ in range(c))
    for places in filled.values():
        end = 0
        for place, length in sorted(places):
            assert place == end
            end += length
        assert end <= 60
        assert sum(3 * n > 60 for _, n in places) <= 2


def check(rows, docs, capacity):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at : at + capacity], "<u4")
            expected.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_odd_texts(spark, make_docs):
    # made-up texts: separators that are no white space, marks apart from their letters, token names as text
    texts = [None, "", " \n\t ", "a\x1cb c\x1f", "é x ́y", "ΣΟΦΟΣ İstanbul", "x<|endoftext|>y <|ENDOFTEXT|>", "it's we'll　a b"]
    texts += ["one two three"] * 5 + ["word " * 100, (3, "an id again"), (3, "an id again")]
    docs = make_docs(texts)
    check(pack_documents(docs, VOCABULARY, capacity=16).collect(), [(r.doc_id, r.text) for r in docs.collect()], 16)


def test_empty_table(make_docs):
    assert pack_documents(make_docs([]), VOCABULARY).count() == 0


def test_pack_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, 0, 3, "a"), (2, 0, 5, "b")], "doc_id bigint, piece int, length bigint, sequence string")
    packed = pack(rows, 8).collect()
    assert {(r.doc_id, r.sequence) for r in packed} == {(1, "a"), (2, "b")}
    assert len({r.sequence_id for r in packed}) == 1


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_whole_table_is_packed_tightly(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = packed_sequences(spark, data_dir).collect()
    least = -(-sum(r.length for r in rows) // 4096)
    assert check(rows, docs, 4096) <= 1.05 * least + 1
