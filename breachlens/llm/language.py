"""Name the language of texts by how well each language's own text helps to compress them.

Each language gets a Zstandard raw-content dictionary: text of labelled rows, at
most ``DICTIONARY_BYTES`` of it, from a bounded sample of its own.  A text is compressed
with every dictionary, block by block so that long texts do not serve as their
own dictionary, and the language with the smallest sum wins.  The relative
margin to the second is the score; below ``MIN_MARGIN`` the answer is marked as
not certain.

NULL texts and texts without a letter are ``und`` with score 0.  Ties go to the
language that comes first by name.  Without labelled rows every text is ``und``.  Rows with
equal texts get equal answers, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breachlens.llm.text import hashed_sample
from breachlens.sources.tables import read_table

#: Labelled rows of each language that are learned from, at most.
SAMPLE_ROWS = 1000
ROW_CHARACTERS = 2000
DICTIONARY_BYTES = 100_000
BLOCK_BYTES = 4096
MIN_MARGIN = 0.01
LEVEL = 3
UNKNOWN = "und"


def train(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary content by language, from rows (doc_id, text, lang).

    At most ``SAMPLE_ROWS`` rows of each language, with ``ROW_CHARACTERS``
    characters each, come to the driver.
    """
    rows = hashed_sample(labelled.where("lang is not null and text rlike '\\\\p{L}'"), "doc_id", SAMPLE_ROWS, "lang")
    found: dict[str, bytes] = {}
    for r in rows.select("lang", F.lower(F.substring("text", 1, ROW_CHARACTERS)).alias("t")).orderBy("lang", "doc_id").collect():
        had = found.get(r.lang, b"")
        if len(had) < DICTIONARY_BYTES:
            found[r.lang] = had + b"\n" + r.t.encode()
    return {lang: content[:DICTIONARY_BYTES] for lang, content in sorted(found.items())}


def predict(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Language of every row of (doc_id, text, ...): adds lang_pred, score and certain; drops text.

    Only the text decides; other columns are passed on, unless they have the new names.
    """
    docs = docs.drop("lang_pred", "score", "certain")
    others = [c for c in docs.columns if c != "text"]
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Lower case, so that sentence starts match; NULL where there is no letter to judge.
    rows = docs.select(F.struct(*others).alias("row"), F.when(known, F.lower("text")).cast("binary").alias("text"))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard as zstd

        coders = []
        for lang, content in dictionaries.items():
            shared = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            coders.append((lang, zstd.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False,
                                                     write_dict_id=False)))
        for batch in batches:
            langs, scores = [], []
            for value in batch.column("text"):
                text = value.as_py()
                if text is None or not coders:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
                sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders)
                langs.append(sizes[0][1])
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["row", "lang_pred", "score"])

    found = rows.mapInArrow(classify, StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double"))
    return found.select(*[F.col("row")[c].alias(c) for c in others], "lang_pred", "score",
                        (F.col("score") >= MIN_MARGIN).alias("certain"))


def held_out(doc_id: Column, parts: int, part: int = 2) -> Column:
    """Whether a row belongs to the part that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from three quarters of the labelled rows."""
    docs = read_table(spark, base_dir, "documents")
    known = train(docs.where(~held_out(F.col("doc_id"), 4)).select("doc_id", "text", "lang"))
    return predict(docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "text"), known)
