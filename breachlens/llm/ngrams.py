"""Score texts with a word-trigram model kept as an Elias-Fano trie in memory-mapped files.

The trie has three levels, cut into shards by the hash of the first word.  The
first level lists the words with their counts.  Each word has a pointer to its
successors in the second level, and each of these pairs has one to its own
successors in the third.  The pointers only grow, and Elias-Fano coding stores
them in a few bits each.  A successor holds 32 bits of its word's hash and its
probability in 8 bits.  Looking up a word searches only the successors of the
words before it.

Counts cover all training rows, and every pair and triple is kept, however rare.
Tasks send the triples of each shard as packed arrays, since a row for each
would cost more than the counting.  Each shard's files are written to the
shared checkpoint folder by one task.  Tasks that score texts map them from
there, or from a private copy where the folder is not a mounted one, so texts
are not shuffled.

The probability of a word w after u and v is the discounted share of (u, v, w)
among (u, v)'s occurrences, plus what the discounts leave times the probability
of w after v.  That is made in the same way from the pairs and the add-one
probability of w.  The first word of a text has the add-one probability alone,
the second one that after the first.

Words are split at ASCII white space, A-Z in lower case, and every text ends
with one end token.  NULL is an empty text.  Without training rows every word is
unknown.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.hashing import hashes, slices, whole_groups
from breachlens.llm.language import held_out
from breachlens.session import scratch_folder, written
from breachlens.sources.tables import read_table

DISCOUNT = 0.75
SHARD_TOKENS = 1_000_000
#: Bytes of text whose triples a task counts or scores at once, about.
SLICE = 6_000_000
END = hashes([b"\n"])  # no word holds a line end
SAMPLE = 32
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(axis=1).astype(np.int64)
#: Place of the k-th set bit of a byte.
_SELECT = np.array([[*np.flatnonzero(b), *[0] * (8 - b.sum())] for b in _BITS])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, and the number of tokens of each."""
    found = [np.concatenate([hashes((t.as_py() or b"").lower().split()), END]) for t in texts]
    return np.concatenate([np.empty(0, np.uint64), *found]), np.array([len(f) for f in found], np.int64)


def quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities in 8 bits, by eighths of a power of two; 255 is zero."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.round(-8 * np.log2(p)), 255).astype(np.uint8)


_VALUES = np.append(2.0 ** (-np.arange(255) / 8), 0.0)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano code of a monotone sequence: low bytes, high parts in unary, and sampled places."""
    high = (values >> 8) + np.arange(len(values))
    bits = np.zeros(int(high[-1]) + 1 if len(values) else 0, np.uint8)
    bits[high] = 1
    return {"low": (values & 255).astype(np.uint8), "high": np.packbits(bits, bitorder="little"),
            "sample": high[::SAMPLE].astype(np.int64)}


def decode(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """Values at the given places of an encoded sequence."""
    place, left = code["sample"][at // SAMPLE], at % SAMPLE
    byte = place >> 3
    current = code["high"][byte] & (255 << (place & 7)).astype(np.uint8)
    todo = np.flatnonzero(left >= _ONES[current])
    while len(todo):
        left[todo] -= _ONES[current[todo]]
        byte[todo] += 1
        current[todo] = code["high"][byte[todo]]
        todo = todo[left[todo] >= _ONES[current[todo]]]
    return ((byte * 8 + _SELECT[current, left] - at) << 8) + code["low"][at]


def search(successors: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted words, each within its own sorted range of successors; -1 where missing."""
    low, high, active = begin.copy(), end.copy(), np.flatnonzero(begin < end)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        less = successors[middle] < wanted[active]
        low[active[less]] = middle[less] + 1
        high[active[~less]] = middle[~less]
        active = active[low[active] < high[active]]
    inside = np.flatnonzero(low < end)
    inside = inside[successors[low[inside]] == wanted[inside]]
    places = np.full(len(low), -1, np.int64)
    places[inside] = low[inside]
    return places


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _store(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array as a whole: a repeated or competing task leaves the same file."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    buffer = io.BytesIO()
    np.save(buffer, array)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(buffer.getbuffer())
    system.move(part, f"{path}/{name}.npy")


def _local(folder: str, name: str) -> str | tempfile._TemporaryFileWrapper:
    """Path of a stored array, or an open copy of it where its folder is not mounted."""
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return f"{path}/{name}.npy"
    copy = tempfile.NamedTemporaryFile()  # goes when the task's model does
    with system.open_input_stream(f"{path}/{name}.npy") as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
    copy.flush()
    return copy


class Model:
    """A trained model: where its files are, and its totals."""

    def __init__(self, folder: str, bits: int, total: int, distinct: int):
        self.folder, self.bits, self.total, self.distinct = folder, bits, total, distinct
        self._files: dict = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_files": {}}

    def level(self, name: str, shard: int) -> np.ndarray:
        """Memory-map a stored array, for as long as the caller keeps it."""
        key = f"{name}-{shard}"
        if key not in self._files:
            self._files[key] = _local(self.folder, key)
        return np.load(getattr(self._files[key], "name", self._files[key]), mmap_mode="r")

    def pointers(self, level: int, shard: int) -> dict[str, np.ndarray]:
        """The code of the pointers into a level."""
        return {k: self.level(f"{k}{level}", shard) for k in ("low", "high", "sample")}

    def shards(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the places of its words, of sorted ``words``."""
        cuts = np.searchsorted(words >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                yield shard, np.arange(a, b)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and first-level places of sorted words; 0 and -1 where unknown."""
        counts, places = np.zeros(len(words), np.int64), np.full(len(words), -1, np.int64)
        for shard, here in self.shards(words):
            known = self.level("words", shard)
            if len(known):
                at = np.minimum(np.searchsorted(known, words[here]), len(known) - 1)
                same = known[at] == words[here]
                places[here[same]] = at[same]
                counts[here[same]] = self.level("counts", shard)[at[same]]
        return counts, places

    def score(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: known tokens, add-one score and model score, in log10."""
        words, number = np.unique(tokens, return_inverse=True)
        counts, places = self.find(words)
        single = (counts + 1.0) / (self.total + self.distinct + 1.0)
        base, chance = single[number], single[number].copy()
        begins = np.cumsum(sizes) - sizes
        previous = np.concatenate([[0], number[:-1]])
        follows = np.ones(len(tokens), bool)
        follows[begins] = False
        order = np.flatnonzero(follows & (places[previous] >= 0))
        order = order[np.argsort(previous[order], kind="stable")]
        cut = np.searchsorted(previous[order], np.arange(len(words) + 1))
        share, rest = np.zeros(len(tokens)), np.ones(len(tokens))  # of the third level
        low, high = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        goes_on = np.append(follows[1:], False)
        for shard, here in self.shards(words):
            at = order[cut[here[0]]:cut[here[-1] + 1]]
            if not len(at):
                continue
            code = self.pointers(2, shard)
            known = here[places[here] >= 0]
            low[known], high[known] = decode(code, places[known]), decode(code, places[known] + 1)
            first = previous[at]
            pair = search(self.level("successors2", shard), low[first], high[first], tokens[at].astype(np.uint32))
            chance[at] = _VALUES[self.level("rest2", shard)[places[first]]] * base[at]
            at, pair = at[pair >= 0], pair[pair >= 0]
            chance[at] += _VALUES[self.level("shares2", shard)[pair]]
            more = goes_on[at]
            at, pair = at[more] + 1, pair[more]
            code = self.pointers(3, shard)
            triple = search(self.level("successors3", shard), decode(code, pair), decode(code, pair + 1), tokens[at].astype(np.uint32))
            rest[at] = _VALUES[self.level("rest3", shard)[pair]]
            share[at[triple >= 0]] = _VALUES[self.level("shares3", shard)[triple[triple >= 0]]]
        chance = share + rest * chance
        add = lambda x: np.add.reduceat(x, begins) if len(begins) else np.empty(0)
        return add((counts[number] > 0).astype(np.int64)), add(np.log10(base)), add(np.log10(chance))


def train(texts: DataFrame) -> Model:
    """Train on all rows of (text)."""
    texts = texts.select(F.col("text").cast("binary").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, n = np.unique(tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    words = written(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = max(1, (total // SHARD_TOKENS).bit_length())
    folder = scratch_folder(texts.sparkSession, "ngrams")
    model = Model(folder, bits, total, distinct)
    shard = F.shiftrightunsigned("word", 64 - bits)
    every = texts.sparkSession.range(1 << bits).select(F.col("id").alias("_g"), F.lit(None).cast("long").alias("word"))

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_g"):
            groups = table.column("_g").to_numpy()
            for g in np.unique(groups):
                rows = table.filter(pa.array(groups == g)).drop_null()
                known = rows.column("word").to_numpy().view(np.uint64)
                order = np.argsort(known)
                _store(folder, f"words-{g}", known[order])
                _store(folder, f"counts-{g}", rows.column("n").to_numpy()[order])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(groups))], names=["shard"])

    rows = words.select(shard.alias("_g"), "word", "n").unionByName(every.withColumn("n", F.lit(None).cast("long")))
    rows.repartition("_g").sortWithinPartitions("_g").mapInArrow(first_level, "shard long").agg(F.count("*")).first()

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            found, sizes = tokens(batch.column(0))
            known, number = np.unique(found, return_inverse=True)
            inside = np.ones(len(found) + 1, bool)
            inside[np.cumsum(sizes) - sizes] = False
            at = np.flatnonzero(inside[1:-1])
            pair, which = np.unique((number[at].astype(np.uint64) << np.uint64(32)) | number[at + 1].astype(np.uint64), return_inverse=True)
            third = np.append(number, 0)[at + 2].astype(np.uint64)
            third[found[at + 1] == END[0]] = 0  # nothing follows the end
            triple, n = np.unique((which.astype(np.uint64) << np.uint64(32)) | third, return_counts=True)
            pair = pair[triple >> np.uint64(32)]
            word, after = known[pair >> np.uint64(32)], known[pair & np.uint64(0xFFFFFFFF)]
            third = np.where(after == END[0], 0, known[triple & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
            parts = [word, after.astype(np.uint32), third, n.astype(np.uint32)]
            cuts = [(g, here[0], here[-1] + 1) for g, here in model.shards(word)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, *_ in cuts], pa.int64()),
                 *(pa.array([part[a:b].tobytes() for _, a, b in cuts], pa.binary()) for part in parts)],
                names=["_g", "word", "next", "third", "n"])

    def store_level(level: int, g: int, context: np.ndarray, after: np.ndarray, share: np.ndarray, contexts: int) -> None:
        for name, part in encode(np.concatenate([[0], np.cumsum(np.bincount(context, minlength=contexts))])).items():
            _store(folder, f"{name}{level}-{g}", part)
        _store(folder, f"successors{level}-{g}", after)
        _store(folder, f"shares{level}-{g}", quantised(share))
        # What the stored shares leave, so that probabilities sum to one.
        given = np.bincount(context, weights=_VALUES[quantised(share)], minlength=contexts)
        _store(folder, f"rest{level}-{g}", quantised(np.clip(1 - given, 1e-6, 1)))

    def upper_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_g"):
            groups = table.column("_g").to_numpy()
            for g in np.unique(groups):
                rows = table.filter(pa.array(groups == g)).drop_null()
                word, after, third, n = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind) for name, kind in (
                    ("word", np.uint64), ("next", np.uint32), ("third", np.uint32), ("n", np.uint32)))
                known, counts = model.level("words", g), model.level("counts", g)
                pair = (np.searchsorted(known, word).astype(np.uint64) << np.uint64(32)) | after
                order = np.lexsort((third, pair))
                pair, third, n = pair[order], third[order], n[order].astype(np.int64)
                new = np.ones(len(pair), bool)
                new[1:] = (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])
                pair, third, n = pair[new], third[new], _sums(n, np.flatnonzero(new))
                new = np.ones(len(pair), bool)
                new[1:] = pair[1:] != pair[:-1]
                which, pair, together = np.cumsum(new) - 1, pair[new], _sums(n, np.flatnonzero(new))
                first, after = (pair >> np.uint64(32)).astype(np.int64), pair.astype(np.uint32)
                store_level(2, g, first, after, (together - DISCOUNT) / counts[first], len(known))
                goes_on = after[which] != END.astype(np.uint32)[0]
                which = which[goes_on]
                store_level(3, g, which, third[goes_on], (n[goes_on] - DISCOUNT) / together[which], len(pair))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(groups))], names=["shard"])

    parts = {name: F.lit(None).cast("binary") for name in ("word", "next", "third", "n")}
    rows = texts.mapInArrow(count_triples, "_g long, word binary, next binary, third binary, n binary").unionByName(
        every.select("_g").withColumns(parts))
    rows.repartition("_g").sortWithinPartitions("_g").mapInArrow(upper_levels, "shard long").agg(F.count("*")).first()
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of (text, ...) without its text, with n_tokens, n_known, base_score and score.

    Columns of these names are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            found, sizes = tokens(batch.column("text"))
            known, base, full = model.score(found, sizes)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(sizes), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(full, pa.float64())],
                names=[*others, "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(*others, F.col("text").cast("binary").alias("text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return rows.mapInArrow(run, f"{schema}n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every row of ``documents`` under a model of six sevenths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "text")
    model = train(docs.where("not held_out"))
    return score(docs, model).withColumn("train_tokens", F.lit(model.total).cast("long"))
