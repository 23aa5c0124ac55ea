"""Byte-level BPE with the ranks of a public tokenizer: texts to token ids and back.

A text is split by the tokenizer's pattern, and each piece is encoded on its own.
Tasks do this with DuckDB: the bytes of each different piece are token-position
rows that join the merge table, and a recursive query contracts the leftmost pair
of lowest rank in every piece until none has a pair left.  Decoding joins ids with
the vocabulary and gathers the bytes of each text in order.

A recursive query keeps its steps, so pieces go through it in groups of bounded
size, and pieces of more than ``LONG`` bytes (text without spaces, mostly) are
contracted through a heap instead, with the same result.

A NULL text counts as empty and has no tokens.  Repeated rows are encoded each,
an empty table gives an empty result, and other columns are not looked at.  A task
holds about 8 MB of text with its pieces at once, or a single longer text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from breachlens.llm.hashing import slices
from breachlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the tokenizer splits texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest piece for the recursive query, in bytes, and the sum of squared lengths of a group of pieces.
LONG = 200
GROUP = 2 ** 25
#: Pieces whose tokens a task remembers.
KNOWN = 1_000_000
NO_PAIR = 2 ** 31 - 1

START = f"""
    SELECT word, list(coalesce(merged, {NO_PAIR}) ORDER BY place) AS ranks
    FROM (SELECT word, generate_subscripts(ids, 1) AS place, unnest(ids)::BIGINT << 32 | unnest(ids[2:] || [-1]) AS pair FROM pieces)
    LEFT JOIN merges USING (pair) GROUP BY word
"""
#: ranks[i] is the token that ids[i] and ids[i + 1] make; a token's id is its rank.
CONTRACT = f"""
    WITH RECURSIVE steps AS (
        SELECT word, ids, ranks FROM pieces JOIN ({START}) USING (word)
        UNION ALL
        SELECT word, ids[:i - 1] || [token] || ids[i + 2:],
               ranks[:greatest(i - 2, 0)] || CASE WHEN i > 1 THEN [coalesce(a.merged, {NO_PAIR})] ELSE [] END
               || [coalesce(b.merged, {NO_PAIR})] || ranks[i + 2:]
        FROM (SELECT *, list_min(ranks) AS token, list_position(ranks, list_min(ranks)) AS i FROM steps WHERE list_min(ranks) < {NO_PAIR}) s
        LEFT JOIN merges a ON a.pair = ids[i - 1]::BIGINT << 32 | token
        LEFT JOIN merges b ON b.pair = token::BIGINT << 32 | ids[i + 2]
    )
    SELECT word, ids FROM steps WHERE list_min(ranks) = {NO_PAIR} ORDER BY word
"""
DECODE = """
    SELECT list(bytes ORDER BY place) AS parts
    FROM (SELECT text, generate_subscripts(ids, 1) AS place, unnest(ids) AS id FROM texts) JOIN vocabulary USING (id)
    GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids from a rank file: lines of a token in Base64 and its id."""
    with open(path, "rb") as file:
        ranks = {int(i): base64.b64decode(token) for token, i in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


class Tokenizer:
    """Encodes and decodes within one Spark task."""

    def __init__(self, tokens: list[bytes]) -> None:
        ids = {token: i for i, token in enumerate(tokens)}
        self.single = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ids[t[:cut]] << 32 | ids[t[cut:]], i) for i, t in enumerate(tokens) for cut in range(1, len(t))
                 if t[:cut] in ids and t[cut:] in ids]
        self.pairs = dict(pairs)
        self.split = regex.compile(PATTERN)
        self.tokens = pa.array(tokens, pa.binary())
        self.known: tuple[pa.Array, pa.ListArray] = (pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self._table("merges", pair=keys, merged=merged.astype(np.int32))
        self._table("vocabulary", id=np.arange(len(tokens), dtype=np.int32), bytes=self.tokens)

    def _table(self, name: str, **columns) -> None:
        self.db.register("arriving", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM arriving")
        self.db.unregister("arriving")

    def _contracted(self, pieces: pa.StringArray) -> pa.ListArray:
        """Token ids of different pieces."""
        ends = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
        ids = self.single[np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
        sizes = np.diff(ends).astype(np.int64)
        all_ids = pa.ListArray.from_arrays(pa.array(ends - ends[0]), pa.array(ids))
        short = np.flatnonzero(sizes <= LONG)
        groups = np.cumsum(sizes[short] ** 2) // GROUP
        words, found = [], []
        for part in np.split(short, np.flatnonzero(np.diff(groups)) + 1) if len(short) else ():
            self._table("pieces", word=part.astype(np.int32), ids=all_ids.take(pa.array(part)))
            out = self.db.sql(CONTRACT).to_arrow_table()
            words.append(out["word"].to_numpy())
            found += out["ids"].cast(pa.list_(pa.int32())).chunks
        long = np.flatnonzero(sizes > LONG)
        found.append(pa.array([self._by_heap(all_ids[int(i)].values.to_pylist()) for i in long], pa.list_(pa.int32())))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate([*words, long]), kind="stable")))

    def _by_heap(self, ids: list[int]) -> list[int]:
        """The same contraction for one long piece: pairs wait in a heap, by rank and place."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        pair = lambda i: self.pairs.get(ids[i] << 32 | ids[after[i]]) if i >= 0 and after[i] >= 0 else None
        waiting = [(token, i) for i in range(len(ids)) if (token := pair(i)) is not None]
        heapq.heapify(waiting)
        while waiting:
            token, i = heapq.heappop(waiting)
            if ids[i] < 0 or pair(i) != token:
                continue  # one of the two has since become part of another token
            gone = after[i]
            ids[i], ids[gone], after[i] = token, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for at in (before[i], i):
                if (new := pair(at)) is not None:
                    heapq.heappush(waiting, (new, at))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        split = [self.split.findall(text) for text in texts]
        pieces = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        if isinstance(pieces, pa.ChunkedArray):
            pieces = pieces.unify_dictionaries().combine_chunks()
        places = pc.index_in(pieces.dictionary, self.known[0])
        new = pieces.dictionary.filter(places.is_null())
        old_words, old_ids = self.known
        self.known = pa.concat_arrays([old_words, new]), pa.concat_arrays([old_ids, self._contracted(new)])
        ids = self.known[1].take(pc.index_in(pieces.dictionary, self.known[0])).take(pieces.indices)
        if len(self.known[0]) > KNOWN:
            self.known = self.known[0][:0], self.known[1][:0]
        ends = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[ends]), ids.values)

    def decode(self, texts: pa.ListArray) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        filled = pc.list_value_length(texts).to_numpy() > 0
        self._table("texts", text=np.flatnonzero(filled), ids=texts.filter(pa.array(filled)))
        parts = self.db.sql(DECODE).to_arrow_table()["parts"].combine_chunks()
        joined = iter(pc.binary_join(parts, b"").to_pylist())
        return [next(joined) if full else b"" for full in filled]


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of each text of (doc_id, text): doc_id, ids."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizer(tokens.value)
        for batch in slices(batches, "text", 8_000_000):
            yield pa.record_batch([batch.column(0), own.encode([t.as_py() or "" for t in batch.column(1)])], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The bytes of each row of (doc_id, ids): doc_id, bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks or default_ranks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizer(tokens.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(own.decode(batch.column(1)), pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, bytes binary")


def document_tokens(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Per document: the number of its tokens, a digest of their ids, and one of the text decoded from them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tokens = spark.sparkContext.broadcast(read_ranks(ranks or default_ranks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizer(tokens.value)
        names = pa.array([str(i) for i in range(len(tokens.value))])
        digests = lambda texts: pa.array([hashlib.sha256(text).hexdigest() for text in texts])
        for batch in slices(batches, "text", 8_000_000):
            ids = own.encode([t.as_py() or "" for t in batch.column(1)])
            numbers = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), ",")
            yield pa.record_batch([batch.column(0), pc.list_value_length(ids).cast(pa.int64()),
                                   digests(t.as_py().encode() for t in numbers), digests(own.decode(ids))],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
