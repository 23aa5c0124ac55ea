"""Find credentials in texts: three fixed patterns, and random strings by character statistics.

The patterns find assignments to names such as ``password``, access-key ids and
long hexadecimal strings.  Further strings are found by two character Markov
models, one of random strings and one of ordinary identifiers.  Both are
trained on labelled samples: values that the patterns find are random strings,
other long words are ordinary ones.  A long string is reported when the
log-likelihood ratio of the models is high enough, in total and per character.

Spans are (kind, start, end) in code points, the end exclusive.  Spans of one
kind do not overlap.  A random string that overlaps a pattern's span is left to
the pattern.  NULL is an empty text and has no spans.  Long texts are read whole,
and rows with equal texts get equal spans.  Without any labelled
random string in the training rows, only the patterns report.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.text import bound, hashed_sample
from breachlens.session import written
from breachlens.sources.tables import read_table

#: Patterns by kind, in the order in which spans at one place are listed, with
#: the group whose length counts and the least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A string that the models judge: a long run of identifier characters that no other letter touches.
CANDIDATE = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{16,}(?![\p{L}\p{N}+/_=-])"
#: Rows with a pattern's match, and as many without one, that the models learn from.
TRAINING_ROWS = 10_000
#: Least log-likelihood ratio in nats, in total and per character pair.
MIN_RATIO, MIN_RATIO_PER_PAIR = 12.0, 0.6
SYMBOLS = 128
#: Weight of a character's overall frequency, in observations: so many that a few
#: unlabelled random strings don't pass their rare pairs off as ordinary.
PRIOR = 100.0


def spans(text: Column, kind: str, order: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has ``least`` characters."""
    def placed(found: Column) -> Column:
        # The pieces between the matches give their places.
        pieces = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        lengths = F.transform(found, lambda x: F.length(x["whole"]))

        def add(state: Column, x: Column) -> Column:
            start = state["end"] + x["gap"]
            return F.struct((start + x["length"]).alias("end"), F.concat(state["starts"], F.array(start)).alias("starts"))

        steps = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(found)).alias("gap"), lengths.alias("length"))
        starts = F.aggregate(steps, F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
                             add, lambda state: state["starts"])
        return F.transform(
            F.filter(F.arrays_zip(starts.alias("start"), lengths.alias("length"), found.alias("match")),
                     lambda x: F.length(x["match"]["part"]) >= least),
            lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                               (x["start"] + x["length"]).alias("end"), x["match"]["part"].alias("value")))

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    empty = F.array().cast("array<struct<start int, order int, kind string, end int, value string>>")
    return F.when(text.rlike(pattern), bound(F.arrays_zip(whole.alias("whole"), part.alias("part")), placed)) \
        .otherwise(empty)


def listed(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"),
                                                                 x["end"].cast("string"))), ",")


def pairs(value: Column) -> Column:
    """Numbers of the neighbouring character pairs of an ASCII string."""
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: (
        F.ascii(F.substring(value, i, F.lit(1))) * SYMBOLS + F.ascii(F.substring(value, i + 1, F.lit(1)))))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with an array column for each pattern's spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({kind: spans(text, kind, i, *how) for i, (kind, how) in enumerate(PATTERNS.items())})


def train(docs: DataFrame) -> list[float] | None:
    """Log-likelihood ratios of character pairs, random to ordinary, by pair number.

    Trained on rows (doc_id, text): at most ``TRAINING_ROWS`` in which a pattern
    matches, however rare they are, and as many others.  None when no row holds
    a labelled random string.
    """
    matched = F.coalesce(reduce(or_, [F.col("text").rlike(pattern) for pattern, *_ in PATTERNS.values()]), F.lit(False))
    parts = [hashed_sample(docs.select("doc_id", "text").where(part), "doc_id", TRAINING_ROWS) for part in (matched, ~matched)]
    rows = pattern_spans(parts[0].union(parts[1]))
    secret = F.filter(F.flatten(F.array("assign", "access", "hex")), lambda x: F.length(x["value"]) >= 16)
    plain = F.filter(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(CANDIDATE), F.lit(0)), lambda x: ~F.exists(
        F.array("assign", "access", "hex"), lambda kind: F.exists(kind, lambda y: F.contains(x, y["value"]))))
    labelled = rows.select(F.lit(1).alias("random"), F.explode(F.transform(secret, lambda x: x["value"])).alias("value")) \
        .union(rows.select(F.lit(0).alias("random"), F.explode(plain).alias("value")))
    counts = (labelled.select("random", F.explode(pairs(F.col("value"))).alias("pair"))
              .groupBy("random", "pair").count().collect())  # at most two rows for each pair of characters
    seen: dict[int, dict[int, int]] = {0: {}, 1: {}}
    for r in counts:
        seen[r.random][r.pair] = r["count"]
    if not seen[1]:
        return None
    used = sorted({p // SYMBOLS for by in seen.values() for p in by} | {p % SYMBOLS for by in seen.values() for p in by})

    def logs(by: dict[int, int]) -> dict[int, float]:
        # Transitions lean on how common the next character is, where a character was rarely left.
        after = {b: sum(by.get(a * SYMBOLS + b, 0) for a in used) for b in used}
        total, out = sum(after.values()), {}
        for a in used:
            left = sum(by.get(a * SYMBOLS + b, 0) for b in used)
            out |= {a * SYMBOLS + b: math.log((by.get(a * SYMBOLS + b, 0) + PRIOR * (after[b] + 0.5) / (total + 0.5 * len(used)))
                                              / (left + PRIOR)) for b in used}
        return out

    random, ordinary = logs(seen[1]), logs(seen[0])
    return [round(random[p] - ordinary[p], 4) if p in random else 0.0 for p in range(SYMBOLS * SYMBOLS)]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of long strings that the random model explains much better than the ordinary one."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def ratio(x: Column) -> Column:
        return F.aggregate(pairs(x["value"]), F.lit(0.0), lambda a, p: a + F.get(table, p))

    def judged(found: Column) -> Column:
        return F.filter(found, lambda x: ratio(x) >= F.greatest(
            F.lit(MIN_RATIO), MIN_RATIO_PER_PAIR * (F.length(x["value"]) - 1)))

    return judged(spans(text, "random", len(PATTERNS), CANDIDATE, 0, 16))


def scan(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the spans of each pattern, ``random``, and ``found``: all in order.

    ``ratios`` come from :func:`train`, by default on ``docs`` itself.  The new
    columns are assign, access, hex, random, base and found; columns of these
    names are replaced.
    """
    ratios = ratios or train(docs)
    out = pattern_spans(docs)
    base = F.sort_array(F.flatten(F.array(*PATTERNS)))
    more = random_spans(F.coalesce(F.col("text"), F.lit("")), ratios) if ratios else F.filter("hex", lambda x: F.lit(False))
    out = out.withColumn("base", base).withColumn("random", more)
    free = F.filter("random", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return out.withColumn("random", free).withColumn("found", F.sort_array(F.concat("base", "random")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of credentials in every row of ``documents``."""
    found = scan(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.size("random").cast("long").alias("n_random"))
