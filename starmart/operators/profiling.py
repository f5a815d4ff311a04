"""Profiles of a raw table as small result tables: schema, statistics, nulls, distinct values,
whitespace, histograms, density curves, outliers and correlations.

Per-column statistics are computed in one wide aggregation (a single pass with map-side partial
aggregation) and only then reshaped to one row per column, so a column never becomes a group that a
single task has to hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.contract import CATEGORICAL_FIELDS, MEASURES, NA_TOKENS
from starmart.functions.parse import parse_decimal
from starmart.functions.text import is_na_token, normalize, strip
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.sequences import running_sums
from starmart.session import stored


def measure_value(c: str) -> Column:
    """A raw measure read as a plain decimal after stripping; missing and unparseable are null."""
    return parse_decimal(normalize(F.col(c)))


def measures_wide(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One double column per measure, named after it, parsed once per row.

    The parsed values leave through a one-row generator, so later statistics read them as columns
    instead of re-expanding the stripping and parsing inside every aggregate.
    """
    row = F.struct(*[measure_value(m).alias(m) for m in measures])
    return raw.select(F.inline(F.array(row)))


def measures_long(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``(column_name, value)`` for every present value of every measure."""
    return _long(measures_wide(raw, measures), measures)


def _long(wide: DataFrame, measures: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value"))
                      for m in measures])
    return wide.select(F.inline(pairs)).where(F.col("value").isNotNull())


def stored_measures(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``measures_wide`` written to shared storage, for profiles that read the values several times."""
    return measures_wide(raw, measures).checkpoint()


def _reshape(row_values: list[tuple[str, list[Column]]], names: list[str],
             stats: DataFrame) -> DataFrame:
    """Turn a one-row table of per-column statistics into one row per column."""
    structs = [F.struct(F.lit(col).alias("column_name"), *[v.alias(n) for v, n in zip(vals, names)])
               for col, vals in row_values]
    return stats.select(F.inline(F.array(*structs)))


def profile_schema(raw: DataFrame, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Position, name, stored type, present values and row count of every column."""
    cols = raw.columns
    stats = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNotNull()
                     & ~F.coalesce(is_na_token(F.col(f"`{c}`").cast("string"), na_tokens),
                                   F.lit(False))).alias(f"_p{i}")
          for i, c in enumerate(cols)],
    )
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    rows = [(c, [F.lit(i + 1), F.lit(types[c]), F.col(f"_p{i}").cast("bigint"),
                 F.col("_rows").cast("bigint")]) for i, c in enumerate(cols)]
    out = _reshape(rows, ["position", "data_type", "present", "rows"], stats)
    return out.select(F.col("position").cast("int"), "column_name", "data_type", "present", "rows")


def profile_nulls(raw: DataFrame, columns: Sequence[str] | None = None,
                  measures: Sequence[str] = MEASURES,
                  na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Missing values (null or an NA token) per column, and unparseable values of the measures."""
    columns = list(columns or raw.columns)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("string")
        missing = v.isNull() | is_na_token(v, na_tokens)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
        if c in measures:
            aggs.append(F.count_if(~missing & measure_value(c).isNull()).alias(f"_u{i}"))
    stats = raw.agg(*aggs)
    rows = [(c, [F.col(f"_m{i}").cast("bigint"),
                 (F.col(f"_u{i}") if c in measures else F.lit(0)).cast("bigint")])
            for i, c in enumerate(columns)]
    return _reshape(rows, ["missing", "unparseable"], stats)


def profile_whitespace(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Present values per column that stripping outer whitespace would change."""
    stats = raw.agg(*[F.count_if(F.col(c).isNotNull() & (strip(F.col(c)) != F.col(c))).alias(f"_w{i}")
                      for i, c in enumerate(columns)])
    rows = [(c, [F.col(f"_w{i}").cast("bigint")]) for i, c in enumerate(columns)]
    return _reshape(rows, ["changed"], stats)


def profile_describe(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure."""
    wide = stored_measures(raw, measures)
    aggs = []
    for i, m in enumerate(measures):
        aggs += [F.count(m).alias(f"_n{i}"), F.avg(m).alias(f"_a{i}"),
                 F.stddev_samp(m).alias(f"_s{i}"), F.min(m).alias(f"_lo{i}"),
                 F.max(m).alias(f"_hi{i}")]
    stats = wide.agg(*aggs)
    rows = [(m, [F.col(f"_n{i}").cast("bigint"), F.col(f"_a{i}"),
                 F.when(F.col(f"_n{i}") >= 2, F.col(f"_s{i}")), F.col(f"_lo{i}"), F.col(f"_hi{i}")])
            for i, m in enumerate(measures)]
    base = _reshape(rows, ["count", "mean", "stddev", "min", "max"], stats)
    quarts = _quartiles(wide, measures)
    out = base.join(quarts, "column_name", "left")
    return out.select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def _quartiles(wide: DataFrame, measures: Sequence[str]) -> DataFrame:
    q = exact_quantiles(_long(wide, measures), ["column_name"], "value", [0.25, 0.5, 0.75])
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
          for n, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])


def profile_outliers(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Values of each measure strictly outside the interquartile fences."""
    wide = stored_measures(raw, measures)
    fences = _quartiles(wide, measures).select(
        "column_name", F.col("p25").alias("q1"), F.col("p75").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = fences.select("column_name", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("low"),
                           (F.col("q3") + 1.5 * iqr).alias("high")).checkpoint()
    # One row per measure: a bounded side to broadcast.
    counts = _long(wide, measures).join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("value") < F.col("low")).alias("below"),
        F.count_if(F.col("value") > F.col("high")).alias("above"))
    return fences.join(counts, "column_name").select(
        "column_name", "q1", "q3", "low", "high", "below", "above")


def profile_correlation(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pearson correlation and pair count for every unordered pair of measures, in one pass."""
    wide = measures_wide(raw, measures)
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count(x).alias(f"_n{k}"), F.covar_samp(x, y).alias(f"_c{k}"),
                 F.stddev_samp(x).alias(f"_sx{k}"), F.stddev_samp(y).alias(f"_sy{k}")]
    stats = wide.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        denom = F.col(f"_sx{k}") * F.col(f"_sy{k}")
        r = F.when((F.col(f"_n{k}") >= 2) & (denom > 0), F.col(f"_c{k}") / denom)
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                F.col(f"_n{k}").cast("bigint").alias("n"),
                                F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
                                .alias("r")))
    return stats.select(F.inline(F.array(*structs)))


def _value_stats(wide: DataFrame, measures: Sequence[str]) -> DataFrame:
    aggs = []
    for i, m in enumerate(measures):
        aggs += [F.count(m).alias(f"_n{i}"), F.min(m).alias(f"_lo{i}"), F.max(m).alias(f"_hi{i}"),
                 F.stddev_samp(m).alias(f"_s{i}")]
    stats = wide.agg(*aggs)
    rows = [(m, [F.col(f"_n{i}").cast("bigint"), F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_s{i}")])
            for i, m in enumerate(measures)]
    return _reshape(rows, ["n", "lo", "hi", "sd"], stats)


def _bin_index(v: Column) -> Column:
    """Index of the last edge ``lo + i * ((hi - lo) / k)`` at or below ``v``, within 0..k-1.

    The quotient gives the index up to one step of rounding; comparing with the two edges around it
    settles it exactly, as counting the edges at or below the value would.
    """
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    last = F.col("k") - 1
    guess = F.least(F.greatest(F.floor((v - F.col("lo")) / step).cast("int"), F.lit(0)), last)
    edge = F.col("lo") + guess * step
    following = F.col("lo") + (guess + 1) * step
    fixed = (F.when(v < edge, guess - 1)
             .when((guess < last) & (v >= following), guess + 1)
             .otherwise(guess))
    return F.least(F.greatest(fixed, F.lit(0)), last)


def profile_histogram(raw: DataFrame, measures: Sequence[str] = MEASURES,
                      bins: int | None = None) -> DataFrame:
    """Equal-width bins per measure, empty bins included; counts sum to the values present.

    The bin count follows NumPy's automatic rule: width = min(Sturges, max(Freedman-Diaconis,
    sqrt / 2)); ``bins`` fixes the count instead.  A bin holds ``[lower, upper)``, the last also its
    upper edge; a constant measure has one bin ``[v - 0.5, v + 0.5]``.  A value falls in the bin of
    the last edge at or below it, so values on an edge fall as NumPy puts them.  Every task counts
    its values per bin, so only those counts are shuffled.
    """
    wide = stored_measures(raw, measures)
    stats = _value_stats(wide, measures).where(F.col("n") > 0)
    quarts = _quartiles(wide, measures).select("column_name", "p25", "p75")
    s = stats.join(quarts, "column_name", "left")
    rng = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    sturges = rng / (F.log2(n) + 1)
    fd = 2 * (F.col("p75") - F.col("p25")) * F.pow(n, F.lit(-1.0 / 3.0))
    sqrt_w = rng / F.sqrt(n)
    width = F.least(sturges, F.greatest(fd, sqrt_w / 2))
    auto_k = F.when(width > 0, F.ceil(rng / width)).otherwise(F.lit(1))
    k = F.lit(bins) if bins else auto_k
    s = s.select("column_name", "lo", "hi", F.greatest(k.cast("int"), F.lit(1)).alias("k"))
    const = F.col("hi") == F.col("lo")
    s = s.select(
        "column_name",
        F.when(const, 1).otherwise(F.col("k")).alias("k"),
        F.when(const, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(const, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).checkpoint()
    # One row per measure: a bounded side to broadcast.
    binned = _long(wide, measures).join(F.broadcast(s), "column_name").select(
        "column_name", _bin_index(F.col("value")).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = s.select("column_name", "lo", "hi", "k",
                        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    step2 = (F.col("hi") - F.col("lo")) / F.col("k")
    out = all_bins.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * step2).alias("lower"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * step2).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def _densities(grids: dict[str, tuple[np.ndarray, float, int]]):
    """A task's part of each measure's density: the kernels of all its values at every grid point."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {name: np.zeros(len(xs)) for name, (xs, _, _) in grids.items()}
        for batch in batches:
            for name, (xs, width, _) in grids.items():
                values, rows = np.unique(batch[name].dropna(), return_counts=True)
                total[name] += np.exp(-((xs[:, None] - values) / width) ** 2 / 2) @ rows
        for name, (xs, width, n) in grids.items():
            density = total[name] / (n * width * math.sqrt(2 * math.pi))
            yield pd.DataFrame({"column_name": name, "point": range(len(xs)), "x": xs, "density": density})
    return parts


def profile_density(raw: DataFrame, measures: Sequence[str] = MEASURES,
                    points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on ``points`` grid points per measure.

    Every task sums the kernels of its own values, so one row per measure, grid point and task is shuffled.
    """
    wide = stored_measures(raw, measures)
    # One row per measure comes to the driver.
    stats = _value_stats(wide, measures).where((F.col("n") >= 2) & (F.col("sd") > 0)).collect()
    grids = {r.column_name: (r.lo + np.arange(points) * ((r.hi - r.lo) / (points - 1)), r.sd * r.n ** -0.2, r.n)
             for r in stats}
    parts = wide.mapInPandas(_densities(grids), "column_name string, point int, x double, density double")
    return parts.groupBy("column_name", "point", "x").agg(F.sum("density").alias("density"))


def profile_distinct_values(raw: DataFrame, columns: Sequence[str], order: str = "src_pos",
                            na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Distinct raw values of each column (null and NA tokens as one null), in order of first
    appearance, with their row counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(~is_na_token(F.col(c), na_tokens), F.col(c)).alias("value"))
                      for c in columns])
    long = raw.select(order, F.inline(pairs))
    per = long.groupBy("column_name", "value").agg(
        F.min(order).alias("first_src_pos"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    numbered = running_sums(per.withColumn("appearance", F.lit(1)), ["column_name"], ["first_src_pos"],
                            ["appearance"])
    return numbered.select("column_name", "value", "first_src_pos", F.col("appearance").cast("int"), "rows")


def _shares_apart(counts: DataFrame, months: DataFrame) -> DataFrame:
    """``(month, column_name, value, now, before)``: rows of a value in a month and in the month with rows
    before it."""
    following = months.select(F.col("previous").alias("month"), F.col("month").alias("next"))
    # One row per month: a bounded side to broadcast.
    later = counts.join(F.broadcast(following), "month").select(
        F.col("next").alias("month"), "column_name", "value", F.lit(0).alias("now"), F.col("rows").alias("before"))
    own = counts.select("month", "column_name", "value", F.col("rows").alias("now"), F.lit(0).alias("before"))
    return own.unionByName(later).groupBy("month", "column_name", "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))


def profile_drift(raw: DataFrame, measures: Sequence[str] = MEASURES,
                  columns: Sequence[str] = CATEGORICAL_FIELDS, arrived: str = "ingest_ts") -> DataFrame:
    """How far each column's values and missing share moved from one month of arrivals to the next.

    ``distance`` lies between 0 (equal shares) and 1 (nothing in common): for a measure the largest gap
    between both cumulative distributions, for other columns half the sum of all changes in share.  It is
    null if a month has no value.  Months without rows are passed over.  Rows are counted per month and value
    first; running counts over all values of a measure come from ranges, not from one sorted group.
    """
    names = [*measures, *columns]
    row = F.struct(F.trunc(F.to_date(arrived), "month").alias("month"),
                   *[measure_value(m).alias(m) for m in measures], *[normalize(F.col(c)).alias(c) for c in columns])
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), (F.col(n) if n in measures else F.lit(None))
                               .cast("double").alias("number"), (F.lit(None) if n in measures else F.col(n))
                               .cast("string").alias("label")) for n in names])
    counts = raw.select(F.inline(F.array(row))).select("month", F.inline(cells)).groupBy(
        "month", "column_name", F.struct("number", "label").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    counts = stored(counts)

    is_value = F.coalesce(F.col("value.number").isNotNull() | F.col("value.label").isNotNull(), F.lit(False))
    per_month = counts.groupBy("month", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(is_value, F.col("rows")).otherwise(0)).alias("present"))
    by_month = Window.partitionBy("column_name").orderBy("month")  # one row per month
    totals = per_month.withColumn("missing_share", 1 - F.col("present") / F.col("rows")).select(
        "month", "column_name", "present", "missing_share", *[F.lag(c).over(by_month).alias(f"prev_{c}")
                                                              for c in ("month", "present", "missing_share")])
    totals = totals.where(F.col("prev_month").isNotNull()).checkpoint()

    months = totals.select("month", F.col("prev_month").alias("previous")).distinct()
    shares = _shares_apart(counts.where(is_value), months)
    ordered = running_sums(shares.where(F.col("column_name").isin(list(measures))), ["column_name", "month"],
                           ["value"], ["now", "before"])
    # One row per month and column: a bounded side to broadcast.
    both = F.broadcast(totals.where("present > 0 and prev_present > 0"))
    gap = F.abs(F.col("now") / F.col("present") - F.col("before") / F.col("prev_present"))
    key = ["month", "column_name"]
    distances = ordered.join(both, key).groupBy(*key).agg(F.max(gap).alias("distance")).unionByName(
        shares.where(F.col("column_name").isin(list(columns))).join(both, key).groupBy(*key).agg(
            F.least(F.sum(gap) / 2, F.lit(1.0)).alias("distance")))
    return totals.join(distances, key, "left").select(
        *key, "present", "missing_share", "prev_missing_share", "distance")


def na_token_audit(raw: DataFrame, columns: Sequence[str],
                   na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Rows per column and form of missing value: true nulls (token null) and each exact NA token."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token"))
                      for c in columns])
    long = raw.select(F.inline(pairs)).where(F.col("token").isNull()
                                             | is_na_token(F.col("token"), na_tokens))
    return long.groupBy("column_name", "token").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def head_rows(raw: DataFrame, n: int = 10, order: str = "src_pos") -> DataFrame:
    """The ``n`` first rows in ``order``, unchanged (a top-n, not a full sort)."""
    return raw.orderBy(order).limit(n)


def select_numeric(df: DataFrame, keep: Sequence[str] = (), order: Sequence[str] | None = None,
                   include: Sequence[type] = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                              T.ShortType, T.DecimalType),
                   exclude: Sequence[str] = ()) -> DataFrame:
    """Columns chosen by type: ``keep`` first, then numeric columns (minus ``exclude``)."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, tuple(include)) and f.name not in keep
               and f.name not in exclude]
    if order is not None:
        numeric = [c for c in order if c in numeric] + [c for c in numeric if c not in order]
    return df.select(*keep, *numeric)
