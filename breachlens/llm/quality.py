"""Reject documents whose text repeats itself or reads like none of the reference languages.

Base counts come first: words, characters in words, symbols, repeated lines and
words in repeated three-word windows.  A document fails them when it has fewer
than ``MIN_WORDS`` words or when more than half of its words lie in repeated
windows.

The rest is judged by distribution.  Each language with labelled rows gets two
reference histograms: character classes and common words.  They count every
labelled row.  A document's own histograms are compared
with them by Jensen-Shannon distance (0 equal, 1 disjoint).  Documents that are
far from every language are rejected, but only where they are long enough for
their histogram to mean something.

NULL and empty texts have no words and fail the base counts.  Without labelled
rows there are no references, and the base counts decide alone.  Rows with equal
id and text get equal results.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.text import bound, words
from breachlens.session import written
from breachlens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 0.5
COMMON_WORDS = 50
#: Distances above these reject a document; its histogram needs so many entries at least.
MAX_CLASS_DISTANCE, MIN_CHARACTERS = 0.32, 200
MAX_WORD_DISTANCE, MIN_COMMON_WORDS = 0.8, 50

#: Windows are numbered by place below this power of two; the bits above it hold their hash.
PLACES = 2 ** 26

SYMBOLS = r"[#*$%&|<>]"
#: Character classes by name; what is left of a word's characters is letters.
CLASSES = {"digit": r"[0-9]", "upper": r"\p{Lu}", "stop": r"[.,;:!?]",
           "mark": r"[\p{P}\p{S}&&[^.,;:!?]]"}
#: Most characters of a text: no class or symbol has them, so the others are counted without them.
COMMON = r"[a-z\x20\x09-\x0D]"


def characters(text: Column, kind: str) -> Column:
    """How many characters of a class a text has: what it gets shorter by without them."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{kind}+", ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(w: Column) -> Column:
    """How many of a text's words lie inside three-word windows that occur at least twice in it.

    Most texts have as many distinct hashes as windows, and so no repeat.  In
    the others each window becomes one number, its hash above its place, so that
    sorting brings equal windows together.  Neighbours with equal hashes are
    compared word by word.  In a text where two of them differ, or with more
    words than places, the windows themselves are sorted.
    """
    n = F.greatest(F.size(w) - 2, F.lit(0))
    triples = F.arrays_zip(F.slice(w, 1, n), F.slice(w, 2, n), F.slice(w, 3, n))

    def neighbours(ordered: Column) -> Column:
        return F.arrays_zip(ordered.alias("a"), F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))).alias("b"))

    def by_hash(ordered: Column) -> Column:
        def places(x: Column) -> Column:
            a, b = (x[name].bitwiseAND(F.lit(PLACES - 1)).cast("int") for name in ("a", "b"))
            return F.when(F.slice(w, a + 1, F.lit(3)) == F.slice(w, b + 1, F.lit(3)), F.array(a, b))

        return F.transform(F.filter(neighbours(ordered), lambda x: x["a"].bitwiseXOR(x["b"]).between(0, PLACES - 1)), places)

    def by_window(ordered: Column) -> Column:
        return F.transform(F.filter(neighbours(ordered), lambda x: x["a"]["window"] == x["b"]["window"]),
                           lambda x: F.array(x["a"]["place"], x["b"]["place"]))

    def covered(hashes: Column) -> Column:
        numbers = F.transform(hashes, lambda x, i: x.bitwiseAND(F.lit(-PLACES)).bitwiseOR(i))
        windows = F.transform(triples, lambda x, i: F.struct(x.alias("window"), i.alias("place")))
        pairs = bound(bound(F.sort_array(numbers), by_hash), lambda x: F.when(
            F.exists(x, lambda y: y.isNull()) | (F.size(w) > PLACES), bound(F.sort_array(windows), by_window)).otherwise(x))
        inside = F.aggregate(
            F.sort_array(F.flatten(pairs)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"), (p + 3).alias("end")),
            lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(inside)

    return bound(F.transform(triples, lambda x: F.xxhash64(x)), covered)


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with _key, the base counts, characters by class and base_failed."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(w: Column, rest: Column) -> dict[str, Column]:
        return {
            "_key": F.xxhash64("doc_id", "text"),
            "n_words": F.size(w).cast("long"),
            "word_chars": F.length(F.array_join(w, "")).cast("long"),
            "n_symbols": characters(rest, SYMBOLS).cast("long"),
            "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_words(w).cast("long"),
            **{f"_{name}": characters(rest, pattern) for name, pattern in CLASSES.items()}}

    # A generated row of counts: filters on them stay above it, so no count is computed again inside a filter.
    parts = F.struct(words(text).alias("words"), F.regexp_replace(text, f"{COMMON}+", "").alias("rest"))
    out = docs.drop(*counts(F.lit(None), text)).select("*", F.inline(F.transform(F.array(parts), lambda x: F.struct(
        *[c.alias(name) for name, c in counts(x["words"], x["rest"]).items()]))))
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words")))


def distance(entries: Column) -> Column:
    """Jensen-Shannon distance of two histograms from their entries (p, q) where p is above 0."""
    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    def add(total: Column, x: Column) -> Column:
        # Entries that only q has give q / 2 each; all of q is counted so at the start.
        p, q, mean = x["p"], x["q"], (x["p"] + x["q"]) / 2
        return total + F.when(p > 0, (part(p, mean) + part(q, mean) - q) / 2).otherwise(0.0)

    return F.sqrt(F.greatest(F.aggregate(entries, F.lit(0.5), add), F.lit(0.0)))


def class_shares() -> Column:
    """Shares of the character classes among a text's word characters, letters last."""
    counted = [F.col(f"_{name}") for name in CLASSES]
    rest = F.greatest(F.col("word_chars") - sum(counted), F.lit(0))
    return F.array(*[c / F.greatest("word_chars", F.lit(1)) for c in [*counted, rest]])


def language_references(docs: DataFrame) -> tuple[list[list[float]], list[tuple[str, list[float]]]]:
    """Reference histograms from all labelled rows (text, lang).

    Returns the class shares of each language, and the common words with their
    share in each language, at most ``COMMON_WORDS`` times the languages.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    text = F.col("text")
    parts = F.struct(characters(text, r"[\x20\x09-\x0D]").alias("spaces"), F.regexp_replace(text, f"{COMMON}+", "").alias("rest"))
    classes = (labelled.select("lang", F.length(text).alias("length"), F.inline(F.array(parts)))
               .select("lang", (F.col("length") - F.col("spaces")).alias("word_chars"),
                       *[characters(F.col("rest"), p).alias(f"_{n}") for n, p in CLASSES.items()])
               .groupBy("lang").agg(*[F.sum(c).alias(c) for c in ["word_chars", *[f"_{n}" for n in CLASSES]]])
               .orderBy("lang").select("lang", class_shares().alias("shares")).collect())
    langs = [r.lang for r in classes]
    if not langs:
        return [], []
    counts = labelled.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")) \
        .where("word != ''").groupBy("word", "lang").count()
    by_word = written(counts.groupBy("word").agg(*[F.sum(F.when(F.col("lang") == x, F.col("count")).otherwise(0)).alias(f"n{i}")
                                           for i, x in enumerate(langs)]), "common-words")
    common = {}
    for i in range(len(langs)):
        for r in by_word.orderBy(F.desc(f"n{i}"), "word").limit(COMMON_WORDS).collect():
            common[r.word] = [r[f"n{k}"] for k in range(len(langs))]
    totals = [max(1, sum(c[i] for c in common.values())) for i in range(len(langs))]
    return [r.shares for r in classes], [(w, [n / t for n, t in zip(c, totals)]) for w, c in sorted(common.items())]


def judged(docs: DataFrame, references: tuple | None = None) -> DataFrame:
    """``docs`` with the base counts, class_distance, word_distance and kept.

    Distances are those to the nearest language, NULL where the text is too
    short for them.  ``references`` come from :func:`language_references`, by
    default fitted on ``docs`` itself.  Columns of the new names are replaced.
    """
    docs = docs.drop("n_common", "class_distance", "word_distance")
    classes, common = references or language_references(docs)
    out = base_counts(docs)
    if not classes:
        return out.withColumns({"class_distance": F.lit(None).cast("double"), "word_distance": F.lit(None).cast("double"),
                                "kept": ~F.col("base_failed")})
    to_class = [distance(F.arrays_zip(class_shares().alias("p"), F.array(*[F.lit(float(q)) for q in ref]).alias("q")))
                for ref in classes]
    listed = docs.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps([{"word": w, "q": q} for w, q in common])),
        "array<struct<word string, q array<double>>>")).alias("x")).select("x.*")
    found = (docs.select(F.xxhash64("doc_id", "text").alias("_key"), F.explode(words(F.lower("text"))).alias("word"))
             .join(F.broadcast(listed.select("word")), "word").groupBy("_key", "word").agg(F.count("*").alias("c"))
             .join(F.broadcast(listed), "word")
             .groupBy("_key").agg(F.sum("c").alias("n_common"), F.collect_list(F.struct("c", "q")).alias("found")))

    def word_entries(i: int) -> Column:
        return F.transform("found", lambda x: F.struct((x["c"] / F.col("n_common")).alias("p"), F.get(x["q"], F.lit(i)).alias("q")))

    to_word = [distance(word_entries(i)) for i in range(len(classes))]
    nearest = found.select("_key", "n_common", F.array_min(F.array(*to_word)).alias("word_distance"))
    out = out.join(nearest, "_key", "left").withColumns({
        "class_distance": F.when(F.col("word_chars") >= MIN_CHARACTERS, F.array_min(F.array(*to_class))),
        "word_distance": F.when(F.col("n_common") >= MIN_COMMON_WORDS, F.col("word_distance"))})
    strange = (F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False))
               | F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False)))
    return out.withColumn("kept", ~F.col("base_failed") & ~strange)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts, distances and verdict of every row of ``documents``."""
    return judged(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
