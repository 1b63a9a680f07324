"""Quality rules with robust outliers: texts whose statistics are far from those of their language and source.

Plain rules fail texts of fewer than 50 words, and those of which more than
half stands in word triples that the text repeats.  For the rest, each text is
a vector of transformed statistics.  For every language and source the
minimum-covariance-determinant estimate gives the centre and spread of the
bulk of the vectors, unmoved by the odd ones, and a text is rejected by its
Mahalanobis distance.

Everything is DataFrame functions.  The steps that refine an estimate read a
narrow table of statistics and exchange only sums and quantile summaries, so a
source with most of the texts is no heavier than others.  A null text has no
words.  Null languages and sources are values of their own; sources with fewer
than ``FEWEST`` texts in a language are taken together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50
FEWEST = 200
BULK = 0.75
MOST_STEPS = 8
#: Upper 1 in 100,000 of the chi-squared distribution with 6 degrees of freedom, and its median.
CUT, MIDDLE = 33.1, 5.35
#: Each statistic and the smallest spread that counts as such; where no other text repeats any, a tenth of repeated lines or words is too far.
VECTOR = {"length": 0.08, "symbols": 0.25, "signs": 0.25, "capitals": 0.25, "lines": 0.4, "repeats": 0.4}


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and deep in lambdas the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a triple of words found twice or more.

    Each triple's hash gives up its lowest bits to the triple's place.  After
    one sort, equal triples are neighbours and still tell where they stand.
    """

    def count(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + 1)).cast("int")

        def keys(b: Column) -> Column:
            return F.sort_array(F.transform(
                F.sequence(F.lit(0), F.size(w) - 3),
                lambda i: F.call_function("shiftleft", F.call_function("shiftright", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), b), b).bitwiseOR(i.cast("long")),
            ))

        def places(b: Column) -> Column:
            high = lambda x: F.call_function("shiftright", x, b)
            same = lambda x, y: F.coalesce(high(x) == high(y), F.lit(False))
            return bound(keys(b), lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))),
                lambda x: x - F.call_function("shiftleft", high(x), b),
            )))

        found = bound(bits, places)
        total = F.aggregate(
            found, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
            lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), x - s["last"])).alias("n")),
            lambda s: s["n"])
        return F.when(F.size(w) > 3, total).otherwise(F.lit(0).cast("long"))

    return bound(words, count)


def statistics(docs: DataFrame, key: str, text: str, lang: str, source: str) -> DataFrame:
    """Counts of every text: the base ones, and the signs, capitals and lines that the vectors need."""
    t = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(t, pattern, "")).cast("long")
    trimmed = F.regexp_replace(t, f"^{BLANK}+", "")
    words = F.filter(F.split(trimmed, f"{BLANK}+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        F.col(key).alias("key"), F.to_json(F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"))).alias("unit"),
        F.to_json(F.struct(F.col(lang).alias("lang"))).alias("wider"),
        bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )).alias("w"),
        without(r"[^#*$%&|<>]+").alias("n_symbols"),
        without(r"[^!-/:-@\[-`{-~]+").alias("n_signs"),
        without(r"[^\p{Lu}]+").alias("n_capitals"),
        bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select("key", "unit", "wider", "w.*", "l.*", "n_symbols", "n_signs", "n_capitals")


def vectors(stats: DataFrame) -> DataFrame:
    """The statistics with their transformed vector; shares are on a logarithmic scale from 1 in 100 words on."""
    share = lambda n, of: F.log1p(100 * F.col(n) / F.greatest(F.col(of), F.lit(1)))
    return stats.withColumns({
        "length": F.log(F.greatest(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)), F.lit(0.1))),
        "symbols": share("n_symbols", "n_words"), "signs": share("n_signs", "n_words"), "capitals": share("n_capitals", "n_words"),
        "lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words"),
    })


def distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance by the estimate of the row's unit."""
    rows = rows.join(estimates, "unit")
    names = list(VECTOR)
    for i, x in enumerate(names):  # solve the triangular system one row at a time
        rest = F.col(x) - F.col(f"m_{x}")
        for y in names[:i]:
            rest = rest - F.col(f"l_{x}_{y}") * F.col(f"z_{y}")
        rows = rows.withColumn(f"z_{x}", rest / F.col(f"l_{x}_{x}"))
    return rows.withColumn("d2", sum(F.col(f"z_{x}") ** 2 for x in names))


def factored(moments: DataFrame) -> DataFrame:
    """Centres with the Cholesky factor of each covariance, from columns ``m_x`` and ``c_x_y``."""
    names = list(VECTOR)
    for i, x in enumerate(names):
        for j, y in enumerate(names[: i + 1]):
            rest = F.col(f"c_{x}_{y}")
            for z in names[:j]:
                rest = rest - F.col(f"l_{x}_{z}") * F.col(f"l_{y}_{z}")
            moments = moments.withColumn(f"l_{x}_{y}", F.sqrt(F.greatest(rest, F.lit(VECTOR[x] ** 2))) if x == y else rest / F.col(f"l_{y}_{y}"))
    size = sum(F.log(F.col(f"l_{x}_{x}")) for x in names)
    return moments.select("unit", *[f"m_{x}" for x in names], *[f"l_{x}_{y}" for i, x in enumerate(names) for y in names[: i + 1]], size.alias("volume"))


def covariances(rows: DataFrame) -> DataFrame:
    names = list(VECTOR)
    pairs = [(x, y) for i, x in enumerate(names) for y in names[: i + 1]]
    return rows.groupBy("unit").agg(
        *[F.avg(x).alias(f"m_{x}") for x in names],
        *[(F.covar_pop(x, y) + (VECTOR[x] ** 2 if x == y else 0)).alias(f"c_{x}_{y}") for x, y in pairs])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each unit, and the scale that fits its distances to the model.

    The first estimate is made of medians.  Each step keeps the ``BULK`` of the
    rows that are nearest by the last estimate and estimates anew from them,
    which never raises the determinant; it ends when no unit gains by it.
    """
    names = list(VECTOR)
    middle = rows.groupBy("unit").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in names])
    off = rows.join(middle, "unit").groupBy("unit").agg(
        *[F.first(f"m_{x}").alias(f"m_{x}") for x in names],
        *[(F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5, 1000) * 1.4826).alias(f"s_{x}") for x in names])
    first = off.select("unit", *[f"m_{x}" for x in names], *[
        (F.col(f"s_{x}") ** 2 + VECTOR[x] ** 2 if x == y else F.lit(0.0)).alias(f"c_{x}_{y}") for i, x in enumerate(names) for y in names[: i + 1]])
    estimates, before = written(factored(first), "estimates"), None
    for _ in range(MOST_STEPS):
        near = distance(rows, estimates).select("unit", *names, "d2")
        cut = near.groupBy("unit").agg(F.percentile_approx("d2", BULK, 1000).alias("cut"))
        estimates = written(factored(covariances(near.join(cut, "unit").where("d2 <= cut"))), "estimates")
        volume = estimates.agg(F.sum("volume")).first()[0]
        if before is not None and volume is not None and before - volume < 0.01:
            break
        before = volume
    scale = distance(rows, estimates).groupBy("unit").agg((F.percentile_approx("d2", 0.5, 1000) / MIDDLE).alias("scale"))
    return estimates.join(scale, "unit")


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``(key, counts, base_failed, distance, kept)`` for every text."""
    stats = written(statistics(docs, key, text, lang, source), "statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = vectors(stats.withColumn("base_failed", failed))
    large = stats.where("not base_failed").groupBy("unit").count().where(F.col("count") >= FEWEST).select("unit", F.lit(True).alias("large"))
    rows = stats.join(large, "unit", "left").withColumn("unit", F.when(F.col("large"), F.col("unit")).otherwise(F.col("wider"))).drop("wider", "large")
    rows = written(rows, "vectors")
    estimates = robust_estimates(rows.where("not base_failed"))
    base = ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    good = distance(rows.where("not base_failed"), estimates)
    far = F.col("d2") / F.greatest(F.col("scale"), F.lit(1.0))
    return good.select(*base, far.alias("distance"), (far <= CUT).alias("kept")).unionByName(
        rows.where("base_failed").select(*base, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts and verdict of every document."""
    return judge_quality(read_table(spark, source_dir, "documents")).withColumnRenamed("key", "doc_id")
