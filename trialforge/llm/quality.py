"""Quality rules: text statistics, fixed limits, and robust outliers for each language and source.

Beyond fixed limits, a document is judged against its own language and
source. The minimum covariance determinant (MCD) gives their typical
statistics: mean and covariance of the three quarters of documents that lie
closest together, found by concentration steps. Junk cannot shift these
estimates, however far out it lies. Documents beyond a Mahalanobis distance
are outliers.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialforge.sources.storage import cut_lineage
from trialforge.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50

# Statistics that are compared, with the smallest standard deviation that counts as spread.
# A source whose documents all agree would otherwise reject the slightest difference.
FEATURES = {"word_length": 0.1, "symbol_share": 0.05, "repeat_share": 0.1, "line_share": 0.1}
GROUP = ("_lang", "_source")
CORE_SHARE, STEPS = 0.75, 4
# Makes the covariance of the core consistent for normal data: 0.75 / P(chi2_6 <= the 0.75 quantile of chi2_4).
CORE_SCALE = 1.49
# The 0.9999 quantile of chi-squared with four degrees of freedom.
LARGEST_DISTANCE = 23.5


def repeated_words(words: Column) -> Column:
    """Words inside word windows that occur twice or more in an array of words, the first occurrence included.

    Windows are sorted by hash, so that equal ones are neighbours; their
    places, sorted again, give the length of the union.
    """
    let = lambda value, use: F.transform(F.array(value), use)[0]
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WINDOW))).alias("hash"), i.alias("at")),
    )

    def places(ordered: Column) -> Column:
        hash_at = lambda i: F.get(ordered, i).getField("hash")
        repeated = F.filter(ordered, lambda w, i: F.coalesce(w.hash == hash_at(i - 1), F.lit(False))
                            | F.coalesce(w.hash == hash_at(i + 1), F.lit(False)))
        return F.array_sort(F.transform(repeated, lambda w: w["at"]))

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sum_, i: F.struct((sum_.n + i + REPEAT_WINDOW - F.greatest(i, sum_.end)).alias("n"),
                                 (i + REPEAT_WINDOW).alias("end")),
        lambda sum_: sum_.n,
    )
    count = let(windows, lambda all_: F.when(
        F.size(F.array_distinct(F.transform(all_, lambda w: w.hash))) == F.size(all_), 0
    ).otherwise(let(let(F.array_sort(all_), places), covered)))
    return F.when(F.size(words) < REPEAT_WINDOW, 0).otherwise(count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, language, source and the statistics of each text; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias(GROUP[0]), F.coalesce("source", F.lit("")).alias(GROUP[1]),
        F.filter(F.split(text, f"{SPACE}+"), lambda word: word != "").alias("_words"),
        without(SPACES).alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).alias("n_symbols"),
        F.transform(F.array(lines), lambda own: F.size(own) - F.size(F.array_distinct(own)))[0].alias("n_dup_lines"),
        F.greatest(F.lit(1), F.size(lines)).alias("_lines"),
    ).withColumns({"n_words": F.size("_words"), "n_repeat_words": repeated_words(F.col("_words"))}).drop("_words")


def with_features(statistics: DataFrame) -> DataFrame:
    """The transformed statistics that outliers are sought in."""
    words = F.greatest(F.lit(1), F.col("n_words"))
    return statistics.withColumns({
        "word_length": F.log(F.greatest(F.lit(1), F.col("word_chars")) / words),
        "symbol_share": F.log1p(F.col("n_symbols") / words),
        "repeat_share": F.col("n_repeat_words") / words,
        "line_share": F.col("n_dup_lines") / F.col("_lines"),
    })


def centre_and_factor(core: DataFrame) -> DataFrame:
    """Mean and the Cholesky factor of the covariance for each group, as columns m_i and l_i_j."""
    names = list(FEATURES)
    moments = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)]
    moments += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])]
    factor = core.groupBy(*GROUP).agg(*moments)
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * CORE_SCALE - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + FEATURES[name] ** 2) if i == j else rest / F.col(f"l_{j}_{j}")
            factor = factor.withColumn(f"l_{i}_{j}", value)
    return factor.drop(*(f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def with_distance(rows: DataFrame, factor: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the row's group, null for groups without estimates."""
    joined = rows.join(factor, list(GROUP), "left")
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = sum((F.col(f"z_{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0))
    return joined.select(*rows.columns, distance.alias("distance"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """MCD estimates for each group: start around the medians, then concentrate on the closest rows again and again."""
    spread = {name: F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(FEATURES)}
    start = rows.groupBy(*GROUP).agg(*spread.values())
    for i, floor in enumerate(FEATURES.values()):
        for j in range(i + 1):
            start = start.withColumn(f"l_{i}_{j}", F.lit(floor if i == j else 0.0))
    estimates = start
    for _ in range(STEPS):
        measured = with_distance(rows, estimates)
        limit = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = measured.join(limit, list(GROUP)).filter(F.col("distance") <= F.col("limit"))
        estimates = cut_lineage(centre_and_factor(core))
    return estimates


def judge(docs: DataFrame) -> DataFrame:
    """Statistics of each document, whether it fails the fixed limits, its distance, and whether it is kept.

    Documents that fail the fixed limits take no part in the estimates. One
    document alone in its group is its own centre and is kept.
    """
    rows = with_features(text_statistics(docs)).withColumn(
        "base_failed",
        (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    )
    rows = cut_lineage(rows)
    judged = with_distance(rows, robust_estimates(rows.filter(~F.col("base_failed"))))
    inlier = F.coalesce(F.col("distance") <= LARGEST_DISTANCE, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & inlier)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *(F.col(name).cast("long") for name in counts), "base_failed", "kept"
    )
