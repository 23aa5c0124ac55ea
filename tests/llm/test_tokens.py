"""Token ids against the tokenizer's own library, and back to the same texts."""

import os
import random

import pytest
import tiktoken

from breachlens.llm import tokens

SCHEMA = "doc_id long, text string, ids string, bytes string"


def _texts():
    """Texts made up for the test: plain, odd, repeated and very long ones."""
    rng = random.Random(4)
    letters = lambda some, n: "".join(rng.choices(some, k=n))
    return [None, "", " ", "a", "It's  a 'test'll\r\n\n  end  ", "\x00\x1c\x85", "漢字かな交じり文" * 60, "Ünïcödé ٣٤ ½ \U0001F600",
            "a" * 5000, "ab" * 101, letters("etaoin", 4000), letters("etaoin   \n", 300_000), "<|endoftext|>", "same text", "same text",
            *[letters("abcdefgh .,'\n\tÄß09", 400) for _ in range(50)]]


@pytest.fixture(scope="module")
def library():
    path = tokens.default_ranks()
    ranks = {token: i for i, token in enumerate(tokens.read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_back(spark, library, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    encoded = tokens.encode(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.bytes) for r in tokens.decode(encoded).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert tokens.encode(docs.limit(0)).count() == 0 and tokens.decode(encoded.limit(0)).count() == 0


def test_groups_and_forgotten_pieces_change_nothing(library, monkeypatch):
    monkeypatch.setattr(tokens, "GROUP", 500)
    monkeypatch.setattr(tokens, "KNOWN", 10)
    own = tokens.Tokenizer(tokens.read_ranks(tokens.default_ranks()))
    texts = [t or "" for t in _texts() if len(t or "") < 1000]
    for part in (texts[:20], texts[20:], texts[:20]):
        assert own.encode(part).to_pylist() == [library.encode_ordinary(t) for t in part]


def test_documents(spark, odd, library):
    rows = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    got = tokens.document_tokens(spark, odd).collect()
    from hashlib import sha256
    for r in got:
        ids = library.encode_ordinary(rows[r.doc_id] or "")
        assert r.n_tokens == len(ids) and r.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256((rows[r.doc_id] or "").encode()).hexdigest()
