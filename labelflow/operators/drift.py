"""Two-sample drift per feature, computed from value counts in Spark.

Both sides are unpivoted to (feature, side, value), nulls and NaN dropped, and counted per
(feature, value) with a partial aggregate. The empirical CDFs come from distributed running totals
over the distinct values (see ``functions.prefix``), and every statistic is then one aggregate per
feature: Kolmogorov-Smirnov, Wasserstein distance, chi-square and Jensen-Shannon distance. Only
one row per feature ever reaches the driver-side broadcast.

Rules of the summary (all parameters): with at most ``small_sample`` reference values, KS with drift
at p < 0.05, or chi-square for at most ``few_values`` distinct reference values; above it,
Wasserstein distance normed by the reference's population standard deviation (floored at 0.001), or
Jensen-Shannon distance, with drift at 0.1 or more. The table drifts when at least half its
features do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.config import materialize
from labelflow.functions.columns import is_number
from labelflow.functions.prefix import running_totals
from labelflow.functions.summaries import bounded_broadcast, small_rows

# Chi-square critical values at significance 0.05 for 1..10 degrees of freedom (standard tables).
CHI2_CRITICAL_05 = [3.841, 5.991, 7.815, 9.488, 11.070, 12.592, 14.067, 15.507, 16.919, 18.307]

SIDE_REF, SIDE_CUR = "reference", "current"


def feature_frame(spark, names: Sequence[str]) -> DataFrame:
    """The list of analysed columns, in order, so that every one gets a row even if a side is empty."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, _pos int")


def long_sides(reference: DataFrame, current: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """(feature, side, value, w) rows for both sides; nulls and NaN are dropped per feature.

    ``weight`` names a column that says how many rows each input row stands for (1 when absent),
    so callers can pre-aggregate repeated rows before the data is unpivoted and shuffled.
    """
    def one(df: DataFrame, side: str) -> DataFrame:
        w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
        cast = df.select(w.alias("_w"), *[F.col(c).cast("double").alias(c) for c in columns])
        long = cast.unpivot(["_w"], list(columns), "feature", "value")
        return long.where(is_number("value") & (F.col("_w") > 0)).withColumn("side", F.lit(side))

    return one(reference, SIDE_REF).unionByName(one(current, SIDE_CUR))


def value_counts(reference: DataFrame, current: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """(feature, value, n_r, n_c): rows per distinct value on each side, checkpointed once.

    Every statistic is computed from this table, whose size is the number of distinct values, so the
    inputs (and the joins behind them) are scanned a single time.
    """
    long = long_sides(reference, current, columns, weight)
    is_ref = F.when(F.col("side") == SIDE_REF, F.col("_w")).otherwise(F.lit(0))
    is_cur = F.when(F.col("side") == SIDE_CUR, F.col("_w")).otherwise(F.lit(0))
    return materialize(long.groupBy("feature", "value").agg(F.sum(is_ref).alias("n_r"), F.sum(is_cur).alias("n_c")))


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value: 2 * sum (-1)^(j-1) exp(-2 j^2 x^2), x = D sqrt(nm/(n+m))."""
    x = d * F.sqrt(F.try_divide(n * m, n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * x * x),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(d.isNull() | x.isNull(), F.lit(None).cast("double")).when(x < 0.2, F.lit(1.0)).otherwise(p)


def _erfc(x: Column) -> Column:
    # Abramowitz-Stegun 7.1.26 for x >= 0 (absolute error below 1.5e-7).
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (
        F.lit(0.254829592)
        + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429))))
    )
    return poly * F.exp(-x * x)


def chi2_p_value(stat: Column, df: Column, max_df: int = 10) -> Column:
    """Upper-tail chi-square probability for integer degrees of freedom (closed forms)."""
    half = stat / F.lit(2.0)
    out = F.lit(None).cast("double")
    for k in range(max_df, 0, -1):
        if k % 2 == 0:
            s, term = F.lit(0.0), F.lit(1.0)
            for i in range(k // 2):
                if i > 0:
                    term = term * half / F.lit(float(i))
                s = s + term
            val = F.exp(-half) * s
        else:
            s, term = F.lit(0.0), F.lit(1.0)
            for i in range(1, (k - 1) // 2 + 1):
                if i > 1:
                    term = term * stat / F.lit(float(2 * i - 1))
                s = s + term
            val = _erfc(F.sqrt(half)) + F.sqrt(F.lit(2.0) * stat / F.lit(math.pi)) * F.exp(-half) * s
        out = F.when(df == k, val).otherwise(out)
    return F.when(stat.isNull() | (df < 1), F.lit(None).cast("double")).otherwise(out)


def chi2_critical(df: Column) -> Column:
    """The 0.05 critical value: tabulated up to 10 degrees of freedom, Wilson-Hilferty beyond."""
    out = F.lit(None).cast("double")
    k = df.cast("double")
    wh = k * F.pow(F.lit(1.0) - F.lit(2.0) / (F.lit(9.0) * k) + F.lit(1.6449) * F.sqrt(F.lit(2.0) / (F.lit(9.0) * k)), 3)
    out = F.when(df > len(CHI2_CRITICAL_05), wh)
    for i, v in enumerate(CHI2_CRITICAL_05, start=1):
        out = F.when(df == i, F.lit(v)).otherwise(out)
    return out


def drift_statistics(reference: DataFrame, current: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Every two-sample statistic per column in one plan.

    Columns: feature, n_ref, n_cur, ref_distinct, ref_std, ks_statistic, ks_p_value,
    wasserstein, wasserstein_normed, chi_square, chi_df, js_distance. Statistics are null when a
    side has no values.
    """
    spark = reference.sparkSession
    counts = value_counts(reference, current, columns, weight)
    mean = counts.groupBy("feature").agg(
        F.sum("n_r").alias("n_ref"), F.sum("n_c").alias("n_cur"),
        F.try_divide(F.sum(F.col("n_r") * F.col("value")), F.sum("n_r").cast("double")).alias("_mean"),
    )
    # population standard deviation of the reference side, two passes over the value counts
    var = counts.join(F.broadcast(mean), "feature").groupBy("feature").agg(
        F.try_divide(F.sum(F.col("n_r") * F.pow(F.col("value") - F.col("_mean"), 2)), F.first("n_ref").cast("double")).alias("_var")
    )
    totals = bounded_broadcast(
        mean.join(var, "feature").select("feature", "n_ref", "n_cur", F.sqrt("_var").alias("ref_std")),
        10_000, "per-feature totals",
    )

    cdf = running_totals(counts, ["feature"], ["value"], ["n_r", "n_c"], next_value=True).join(totals, "feature")
    # null, not zero, where a side is empty: its statistics are then null as well
    n_ref, n_cur = F.nullif("n_ref", F.lit(0)), F.nullif("n_cur", F.lit(0))
    f_r = F.col("cum_n_r") / n_ref
    f_c = F.col("cum_n_c") / n_cur
    gap = F.abs(f_r - f_c)
    r = F.col("n_r") / n_ref
    c = F.col("n_c") / n_cur
    m = (r + c) / F.lit(2.0)

    def kl(p: Column) -> Column:
        return F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))

    per_feature = cdf.groupBy("feature").agg(
        F.max(gap).alias("ks_statistic"),
        F.sum(gap * F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))).alias("wasserstein"),
        F.sum(F.when(F.col("n_r") > 0, n_cur * F.pow(c - r, 2) / r)).alias("chi_square"),
        (F.sum(F.when(F.col("n_r") > 0, 1).otherwise(0)) - 1).cast("int").alias("chi_df"),
        F.count(F.when(F.col("n_r") > 0, 1)).alias("ref_distinct"),
        F.sqrt(F.greatest(F.lit(0.0), F.lit(0.5) * F.sum(kl(r)) + F.lit(0.5) * F.sum(kl(c)))).alias("js_distance"),
    )
    both = (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    out = (
        feature_frame(spark, columns)
        .join(F.broadcast(totals.select("feature", "n_ref", "n_cur", "ref_std")), "feature", "left")
        .join(per_feature, "feature", "left")
        .select(
            "feature",
            "_pos",
            F.coalesce("n_ref", F.lit(0)).cast("bigint").alias("n_ref"),
            F.coalesce("n_cur", F.lit(0)).cast("bigint").alias("n_cur"),
            F.coalesce("ref_distinct", F.lit(0)).cast("bigint").alias("ref_distinct"),
            "ref_std",
            F.when(both, F.col("ks_statistic")).alias("ks_statistic"),
            F.when(both, F.col("wasserstein")).alias("wasserstein"),
            F.when(both, F.col("chi_square")).alias("chi_square"),
            F.when(both, F.col("chi_df")).alias("chi_df"),
            F.when(both, F.col("js_distance")).alias("js_distance"),
        )
    )
    return out.select(
        "*",
        ks_p_value(F.col("ks_statistic"), *[F.nullif(n, F.lit(0)).cast("double") for n in ("n_ref", "n_cur")]).alias("ks_p_value"),
        (F.col("wasserstein") / F.greatest(F.coalesce(F.col("ref_std"), F.lit(0.0)), F.lit(0.001))).alias("wasserstein_normed"),
    )


def summarize(
    stats: DataFrame,
    small_sample: int = 1000,
    few_values: int = 5,
    p_threshold: float = 0.05,
    distance_threshold: float = 0.1,
    share_threshold: float = 0.5,
) -> DataFrame:
    """Verdict per feature from ``drift_statistics``, with the share drifted and the table verdict."""
    small = F.col("n_ref") <= small_sample
    few = F.col("ref_distinct") <= few_values
    test = (
        F.when(small & few, F.lit("chi_square"))
        .when(small, F.lit("ks"))
        .when(few, F.lit("jensen_shannon"))
        .otherwise(F.lit("wasserstein"))
    )
    chi_p = chi2_p_value(F.col("chi_square"), F.col("chi_df"))
    statistic = (
        F.when(small & few, F.col("chi_square"))
        .when(small, F.col("ks_statistic"))
        .when(few, F.col("js_distance"))
        .otherwise(F.col("wasserstein_normed"))
    )
    p_value = F.when(small & few, chi_p).when(small, F.col("ks_p_value"))
    drifted = (
        F.when(small & few, F.col("chi_square") > chi2_critical(F.col("chi_df")))
        .when(small, F.col("ks_p_value") < p_threshold)
        .otherwise(statistic >= distance_threshold)
    )
    per = stats.select(
        "feature",
        "_pos",
        test.alias("test"),
        statistic.cast("double").alias("statistic"),
        p_value.cast("double").alias("p_value"),
        F.coalesce(drifted, F.lit(False)).alias("drifted"),
    )
    w = Window.partitionBy()
    share = F.avg(F.col("drifted").cast("double")).over(w)
    return per.select(
        "feature", "test", "statistic", "p_value", "drifted",
        share.alias("share_drifted"), (share >= share_threshold).alias("dataset_drift"), "_pos",
    ).orderBy("_pos").drop("_pos")


def histograms(reference: DataFrame, current: DataFrame, columns: Sequence[str], bins: int = 10,
               weight: str | None = None) -> DataFrame:
    """Per feature and side, counts in ``bins`` equal bins over the joint range; zero bins included."""
    spark = reference.sparkSession
    counts = value_counts(reference, current, columns, weight)
    rng = bounded_broadcast(counts.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")), 10_000, "feature ranges")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("lo")) / w).cast("int")
    # nudge the float estimate so that lo + b*w <= v < lo + (b+1)*w holds exactly
    b = F.when(F.col("value") < F.col("lo") + raw_bin * w, raw_bin - 1).when(
        F.col("value") >= F.col("lo") + (raw_bin + 1) * w, raw_bin + 1
    ).otherwise(raw_bin)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.lit(bins - 1), F.greatest(F.lit(0), b)))
    binned = counts.join(rng, "feature").groupBy("feature", b.alias("bin")).agg(
        F.sum("n_r").alias(SIDE_REF), F.sum("n_c").alias(SIDE_CUR)
    )
    counts = binned.unpivot(["feature", "bin"], [SIDE_REF, SIDE_CUR], "side", "n")
    grid = (
        feature_frame(spark, columns)
        .select("*", F.posexplode(F.array(F.lit(SIDE_REF), F.lit(SIDE_CUR))).alias("_sp", "side"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(rng, "feature", "left")
    )
    out = grid.join(counts, ["feature", "side", "bin"], "left").select(
        "feature", "side", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "_pos", "_sp",
    )
    return out.orderBy("_pos", "_sp", "bin").drop("_pos", "_sp")


def report_row(summary: DataFrame) -> DataFrame:
    """The summary as one nested row: counts, share, table verdict and a per-feature array."""
    entry = F.struct("feature", "test", "statistic", "p_value", "drifted")
    return summary.agg(
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.sum(F.col("drifted").cast("int")).cast("int").alias("n_drifted"),
        F.first("share_drifted").alias("share_drifted"),
        F.first("dataset_drift").alias("dataset_drift"),
        F.sort_array(F.collect_list(entry)).alias("features"),
    )


REPORT_SCHEMA = T.StructType([
    T.StructField("n_features", T.IntegerType()),
    T.StructField("n_drifted", T.IntegerType()),
    T.StructField("share_drifted", T.DoubleType()),
    T.StructField("dataset_drift", T.BooleanType()),
])


def ks_from_sketches(reference: DataFrame, current: DataFrame, columns: Sequence[str], quantiles: int = 1000,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate KS statistic per feature from quantile sketches of each side.

    Each side is summarised by ``quantiles`` approximate quantiles (a mergeable sketch per feature
    and side, built with partial aggregation); the CDFs are read off the quantile arrays at the union
    of their points. The error is about 2/quantiles + 1/accuracy whatever the data size.
    """
    spark = reference.sparkSession
    long = long_sides(reference, current, columns)
    probs = [(i + 1) / quantiles for i in range(quantiles)]
    sk = long.groupBy("feature").agg(
        F.sum((F.col("side") == SIDE_REF).cast("long")).alias("n_ref"),
        F.sum((F.col("side") == SIDE_CUR).cast("long")).alias("n_cur"),
        F.percentile_approx(F.when(F.col("side") == SIDE_REF, F.col("value")), probs, accuracy).alias("qr"),
        F.percentile_approx(F.when(F.col("side") == SIDE_CUR, F.col("value")), probs, accuracy).alias("qc"),
    )
    q = F.lit(float(quantiles))

    def cdf(arr: str, p):
        return F.size(F.filter(F.col(arr), lambda x: x <= p)) / q

    pts = F.array_union(F.col("qr"), F.col("qc"))
    stat = F.array_max(F.transform(pts, lambda p: F.abs(cdf("qr", p) - cdf("qc", p))))
    both = (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    out = feature_frame(spark, columns).join(sk, "feature", "left")
    return out.orderBy("_pos").select(
        "feature",
        F.coalesce("n_ref", F.lit(0)).cast("bigint").alias("n_ref"),
        F.coalesce("n_cur", F.lit(0)).cast("bigint").alias("n_cur"),
        F.when(both, stat).cast("double").alias("statistic"),
    )


def daily_ks(df: DataFrame, columns: Sequence[str], period: str = "date", max_periods: int = 20_000,
             weight: str | None = None, buckets: int = 64) -> DataFrame:
    """KS of each period against all earlier periods, per column; the first period has no row.

    Rows are counted per (column, value, period) once. Values are cut into buckets at approximate
    quantiles; the per-bucket totals (columns x buckets x periods numbers) give each bucket its
    offsets, and inside a bucket one vectorised pass builds the (values x periods) cumulative
    counts. Each period's statistic is evaluated only at its own values (left and right limits),
    where the supremum of the CDF gap is attained. Work grows with distinct values times periods,
    never with pairs of rows, and no task holds more than one bucket.
    """
    spark = df.sparkSession
    dated = df.where(F.col(period).isNotNull())
    dates = [r[0] for r in small_rows(dated.select(period).distinct().orderBy(period), max_periods, "periods")]
    d = len(dates)
    if d < 2:
        return spark.createDataFrame([], f"{period} date, feature string, n_ref bigint, n_cur bigint, statistic double, p_value double")
    idx_map = F.create_map(*[x for i, day in enumerate(dates) for x in (F.lit(day), F.lit(i))])
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    cast = dated.select(F.element_at(idx_map, F.col(period)).alias("_i"), w.alias("_w"),
                        *[F.col(c).cast("double").alias(c) for c in columns])
    long = cast.unpivot(["_i", "_w"], list(columns), "feature", "value").where(is_number("value") & (F.col("_w") > 0))
    counts = materialize(long.groupBy("feature", "value", "_i").agg(F.sum("_w").alias("n")))
    totals = small_rows(counts.groupBy("feature", "_i").agg(F.sum("n").alias("n")), len(columns) * d, "per-period totals")
    per = {(r["feature"], r["_i"]): r["n"] for r in totals}
    n_ref_arr, n_cur_arr = {}, {}
    for f in columns:
        run, refs, curs = 0, [], []
        for i in range(d):
            refs.append(run)
            cur = per.get((f, i), 0)
            curs.append(cur)
            run += cur
        n_ref_arr[f], n_cur_arr[f] = refs, curs

    # value buckets per feature at approximate quantiles; each bucket is one task's work
    probs = [k / buckets for k in range(1, buckets)]
    cuts = {r["feature"]: list(r["c"]) for r in small_rows(
        counts.groupBy("feature").agg(F.percentile_approx("value", probs, 10_000).alias("c")), len(columns), "cuts")}
    cut_map = F.create_map(*[x for f, c in cuts.items() for x in (F.lit(f), F.array(*[F.lit(float(v)) for v in c]))])
    tagged = counts.withColumn("_b", F.size(F.filter(F.element_at(cut_map, F.col("feature")), lambda c: c < F.col("value"))))
    # per (feature, bucket) totals for each period: offsets of every bucket, a small table
    btot = small_rows(tagged.groupBy("feature", "_b", "_i").agg(F.sum("n").alias("n")), len(columns) * buckets * d, "bucket totals")
    bucket_grid = {}
    for r in btot:
        bucket_grid.setdefault(r["feature"], np.zeros((buckets, d), dtype=np.int64))[r["_b"], r["_i"]] += r["n"]
    offsets = {f: np.vstack([np.zeros((1, d), dtype=np.int64), np.cumsum(g, axis=0)[:-1]]) for f, g in bucket_grid.items()}
    nref = {f: np.asarray(v, dtype=float) for f, v in n_ref_arr.items()}
    ncur = {f: np.asarray(v, dtype=float) for f, v in n_cur_arr.items()}

    def bucket_gaps(pdf):
        import pandas as pd

        f, b = pdf["feature"].iloc[0], int(pdf["_b"].iloc[0])
        vals, pos = np.unique(pdf["value"].to_numpy(), return_inverse=True)
        own = np.zeros((len(vals), d), dtype=np.int64)
        np.add.at(own, (pos, pdf["_i"].to_numpy()), pdf["n"].to_numpy())
        cum = np.cumsum(own, axis=0) + offsets[f][b]          # rows <= v, per period
        below = cum - own                                      # rows < v, per period
        ref_le = np.cumsum(cum, axis=1) - cum                  # earlier periods only
        ref_lt = np.cumsum(below, axis=1) - below
        nr, nc = nref[f], ncur[f]
        with np.errstate(divide="ignore", invalid="ignore"):
            gap = np.maximum(np.abs(ref_le / nr - cum / nc), np.abs(ref_lt / nr - below / nc))
        gap[(own == 0) | ~np.isfinite(gap)] = -1.0
        gap[:, 0] = -1.0
        best = gap.max(axis=0)
        keep = np.nonzero(best >= 0)[0]
        return pd.DataFrame({"feature": f, "_i": keep.astype("int32"), "statistic": best[keep]})

    stats = tagged.groupBy("feature", "_b").applyInPandas(
        bucket_gaps, "feature string, _i int, statistic double"
    ).groupBy("feature", "_i").agg(F.max("statistic").alias("statistic"))
    grid_rows = [(day, f, i, k, n_ref_arr[f][i], n_cur_arr[f][i]) for i, day in enumerate(dates) if i > 0
                 for k, f in enumerate(columns)]
    grid = spark.createDataFrame(grid_rows, f"{period} date, feature string, _i int, _k int, n_ref bigint, n_cur bigint")
    out = grid.join(stats, ["feature", "_i"], "left")
    stat = F.when((F.col("n_ref") > 0) & (F.col("n_cur") > 0), F.col("statistic"))
    return out.orderBy(period, "_k").select(
        period, "feature", "n_ref", "n_cur", stat.alias("statistic"),
        ks_p_value(stat, F.col("n_ref").cast("double"), F.col("n_cur").cast("double")).alias("p_value"),
    )
