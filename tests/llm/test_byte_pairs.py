"""Byte-level BPE against the tiktoken library; all texts are made up for the tests."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken

from repopulse.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(rank_file), special_tokens={})


def test_documents_encode_as_by_the_library_and_decode_to_themselves(spark, tmp_path, rank_file, library):
    chance = random.Random(5)
    letters = ["a", "b", "e", " ", "  ", "\n", "'s", "'LL", "7", "½", "é", "中", "ß", "é", " ", "\x1c", "🙂", "-", "_", "\0"]
    texts = [None, "", " ", "\r\n \t x", "<|endoftext|>", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])), "aab" * 20_000]
    texts += ["".join(chance.choices(letters, k=chance.randrange(60))) for _ in range(2_000)]
    rows = [(i, text, "other", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_pairs.document_token_round_trip(spark, str(tmp_path), rank_file).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_states_may_be_forgotten_between_parts(rank_file, library):
    ranks, chance = byte_pairs.read_ranks(rank_file), random.Random(6)
    transducer, tokens = byte_pairs.TokenTransducer(ranks, known_states=100), list(ranks)
    for _ in range(20_000):
        part = b"".join(chance.choices(tokens, k=chance.randint(1, 5)))
        assert transducer.encode(part) == library._encode_single_piece(part)


def test_decoding_of_characters_spread_over_tokens_and_of_unknown_ids(spark, rank_file):
    ranks = byte_pairs.read_ranks(rank_file)
    split = [ranks[bytes((b,))] for b in "a🙂é".encode()]
    rows = [(0, split), (1, split[:3]), (2, [ranks[b"a"], 10**6, -1]), (3, []), (4, None)]
    table = spark.createDataFrame(rows, "id int, ids array<int>")
    found = dict(table.select("id", byte_pairs.decoded_text("ids", rank_file)).collect())
    assert found == {0: "a🙂é", 1: "a�", 2: "a��", 3: "", 4: None}


def test_no_documents(spark, tmp_path, rank_file):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_pairs.document_token_round_trip(spark, str(tmp_path), rank_file).collect() == []
