"""Feature screening and scaling as aggregations.

Statistics for many columns are computed in one pass (one aggregate row), then
spread into a long table with ``inline``.  Pairwise correlations use the
numerically stable covariance and standard-deviation aggregates; a constant
column gives a NULL correlation instead of a division by zero.  Per-column
statistics joined back to the rows are one row per column, so the broadcast
side is bounded by the schema, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_PER_PASS = 200


def pair_stats(x: str, y: str) -> tuple[Column, Column]:
    """(rows with both present, Pearson r over those rows or NULL) for one pair."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xm = F.when(both, F.col(x).cast("double"))
    ym = F.when(both, F.col(y).cast("double"))
    n = F.count_if(both)
    r = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
    return n, F.when(n >= 2, r)


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table (feature_a, feature_b, n, r) for every pair with a before b.

    Pairs are computed in passes of at most ``PAIRS_PER_PASS`` to keep each
    generated aggregation small.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    parts = []
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        chunk = pairs[start:start + PAIRS_PER_PASS]
        aggs = []
        for k, (a, b) in enumerate(chunk):
            n, r = pair_stats(a, b)
            aggs += [n.alias(f"n{k}"), r.alias(f"r{k}")]
        row = df.agg(*aggs)
        rows = F.inline(F.array(*[
            F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                     F.col(f"n{k}").alias("n"), F.col(f"r{k}").alias("r"))
            for k, (a, b) in enumerate(chunk)]))
        parts.append(row.select(rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlation_prune(df: DataFrame, cols: Sequence[str], threshold: float = 0.90) -> DataFrame:
    """Greedy correlation pruning in column order.

    For column j, ``max_abs_corr`` is the largest |r| with any earlier column,
    whether or not that column is itself dropped; ``dropped`` when it exceeds
    ``threshold``.  A NULL correlation never drops a column.
    """
    aggs = []
    for j, b in enumerate(cols):
        for i, a in enumerate(cols[:j]):
            aggs.append(F.abs(pair_stats(a, b)[1]).alias(f"a{i}_{j}"))
    row = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_n"))
    structs = []
    for j, b in enumerate(cols):
        prev = [F.col(f"a{i}_{j}") for i in range(j)]
        m = F.greatest(*prev) if len(prev) > 1 else (prev[0] if prev else F.lit(None).cast("double"))
        structs.append(F.struct(F.lit(b).alias("feature"), F.lit(j + 1).alias("position"),
                                m.alias("max_abs_corr"),
                                F.coalesce(m > threshold, F.lit(False)).alias("dropped")))
    return row.select(F.inline(F.array(*structs)))


def spread(df: DataFrame, cols: Sequence[str], threshold: float = 0.10) -> DataFrame:
    """(feature, std, kept): sample standard deviation per column, kept above threshold."""
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in cols])
    long = row.unpivot([], list(cols), "feature", "std")
    return long.select("feature", "std", F.coalesce(F.col("std") > threshold, F.lit(False)).alias("kept"))


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
            name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (ids..., name, value) rows, values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def standardize_long(long: DataFrame, name: str = "feature", value: str = "value") -> DataFrame:
    """z = (x - mean) / population std per feature; 0 when the std is 0."""
    stats = long.groupBy(name).agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"))
    z = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((F.col(value) - F.col("_mean")) / F.col("_sd"))
    return long.join(F.broadcast(stats), name).withColumn("z", z).drop("_mean", "_sd")


def median_impute_long(long: DataFrame, train: Column, name: str = "feature",
                       value: str = "value") -> DataFrame:
    """Fill NULL values with the feature's median over training rows (0 if none).

    Adds ``imputed`` (the value was NULL).  The medians are one row per feature.
    """
    med = (long.where(train).groupBy(name).agg(F.median(value).alias("_m")))
    names = long.select(name).distinct()
    med = names.join(med, name, "left").select(name, F.coalesce("_m", F.lit(0.0)).alias("_m"))
    out = long.join(F.broadcast(med), name, "left")
    return (out.withColumn("imputed", F.col(value).isNull())
               .withColumn(value, F.coalesce(F.col(value), F.col("_m"))).drop("_m"))


def pair_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete sums (n, sx, sy, sxx, syy, sxy) for every column pair a before b.

    Each task multiplies its rows' masked value matrices (numpy, one Gram
    product per Arrow batch) and emits one partial row per pair; a grouped sum
    adds the partials.  Work is linear in rows, the output is bounded by the
    number of column pairs, and values are centred on the column means first
    (one small aggregate) so the sums stay well conditioned.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in cols])
    names = np.array(cols, dtype=object)
    iu, ju = np.triu_indices(len(cols), 1)

    def partials(batches):
        acc = None
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float) - shift
            mask = ~np.isnan(x)
            xm = np.where(mask, x, 0.0)
            mf = mask.astype(float)
            part = (mf.T @ mf, xm.T @ mf, (xm * xm).T @ mf, xm.T @ xm)
            acc = part if acc is None else tuple(a + p for a, p in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        yield pd.DataFrame({
            "feature_a": names[iu], "feature_b": names[ju], "n": n[iu, ju],
            "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu],
            "sxy": sxy[iu, ju]})

    schema = ("feature_a string, feature_b string, n double, sx double, sy double, "
              "sxx double, syy double, sxy double")
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = typed.mapInPandas(partials, schema)
    sums = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    return parts.groupBy("feature_a", "feature_b").agg(*[F.sum(c).alias(c) for c in sums])


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, n, r) for every pair with a before b, from :func:`pair_moments`.

    r is the Pearson correlation over rows where both values are present;
    NULL with fewer than two such rows or a constant column.
    """
    m = pair_moments(df, cols)
    n = F.col("n")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    tiny = 1e-12 * (n * n)
    r = F.when((n >= 2) & (vx > tiny) & (vy > tiny), cov / F.sqrt(vx * vy))
    return m.select("feature_a", "feature_b", n.cast("bigint").alias("n"),
                    F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("r"))
