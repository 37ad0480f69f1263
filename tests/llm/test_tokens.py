"""Token ids, token files and packing against the tokenizers library itself."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import merge_rounds, packing, token_files, vocabulary

TEXTS = [None, "", "  \n ", "The cat's out!", "The cat's out!", "ΑΣ ΣΑΣ été Straße 123ab", "a\x1cb c\x85d e", "aaaaaaaaaaaaab" * 40,
         "x <|endoftext|> y<|startoftext|>z", "語の文字 🙂🙂 don't", "the word " * 6000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "kept out") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def expected():
    tok = vocabulary.load_tokenizer(vocabulary.vocabulary_path())
    ids = {3 * i: tok.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    return ids, {k: tok.decode(v, skip_special_tokens=False) for k, v in ids.items()}


def as_ids(data):
    return np.frombuffer(bytes(data), "<u4").tolist()


def test_merge_rounds_equal_the_library(docs, expected):
    rows = merge_rounds.encode_texts(docs).collect()
    assert {r.doc_id: as_ids(r.ids) for r in rows} == expected[0]
    assert {r.doc_id: r.decoded for r in rows} == expected[1]


def test_token_files_keep_order_and_ids(spark, docs, expected, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens")
    at = 0
    for row in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        own = expected[0][row.doc_id] + [token_files.END_OF_TEXT]
        assert (row.start, as_ids(row.ids)) == (at, own)
        at += len(own)


def test_segments_round_trip_with_outliers():
    rng = np.random.default_rng(5)
    ids = np.where(rng.random(5000) < 0.03, rng.integers(0, 1 << 32, 5000), rng.integers(700, 900, 5000)).astype(np.uint32)
    lengths = np.array([0, 1, 4000, 999])
    found = token_files.unpack_segment(token_files.pack_segment(np.array([-5, 0, 7, 1 << 40]), lengths, ids))
    assert [a.tolist() for a in found] == [[-5, 0, 7, 1 << 40], lengths.tolist(), ids.tolist()]


def test_packing_is_whole_gapless_and_tight(docs, expected):
    rows = packing.pack_texts(docs, capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        own = (expected[0][r.doc_id] + [packing.END_OF_TEXT])[r.start:r.start + r.length]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 256
    for key, own in pieces.items():
        assert sum(n for *_, n in own) == len(expected[0][key]) + 1 and [p for p, *_ in sorted(own)] == list(range(len(own)))
    assert len(sequences) == -(-sum(len(i) + 1 for i in expected[0].values()) // 256)


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    for _ in range(40):
        capacity = rng.choice([10, 50, 99])
        counts = {rng.randint(1, capacity): rng.randint(1, 30) for _ in range(rng.randint(1, 12))}
        used, ranks = defaultdict(list), defaultdict(list)
        for length, rank, count, each, sequence, offset in packing.plan_sequences(counts, capacity).tolist():
            for i in range(count):
                used[sequence + i // each].append((offset + i % each * length, length))
                ranks[length].append(rank + i)
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for placed in used.values():
            at = 0
            for offset, length in sorted(placed):
                assert offset == at
                at += length
            assert at <= capacity


def test_empty_tables(docs, spark, scratch):
    none = docs.where(F.lit(False))
    assert merge_rounds.encode_texts(none).count() == packing.pack_texts(none).count() == 0
    token_files.write_token_files(none, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_digests_of_documents(spark, small):
    tok = vocabulary.load_tokenizer(vocabulary.vocabulary_path())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in merge_rounds.encode_documents(spark, small).collect():
        ids = tok.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
