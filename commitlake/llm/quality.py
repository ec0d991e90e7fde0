"""Quality filtering: fixed base rules, then robust outlier detection per language and source.

Text statistics vary by language and source, and low-quality documents are common enough to bias
the sample mean and covariance. Each document's statistics are therefore compared with the minimum
covariance determinant (MCD) estimate for its language and source.
"""

import math
import string
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.corpus import document_key, text_or_empty
from commitlake.llm.mcd import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from commitlake.llm.workers import derive
from commitlake.operators.joins import skew_aware_lookup
from commitlake.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# False positive rate of the distance threshold, assuming normally distributed features.
FALSE_ALARM_RATE = 1e-5

# Smaller (language, source) groups fall back to the corpus-wide estimate.
MIN_GROUP_SIZE = 50

# (numerator, denominator, minimum standard deviation after the transform) for each ratio.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.20),
    ("n_repeat_words", "n_words", 0.15),
)
WORD_LENGTH_MIN_STDDEV = 0.10

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_SPACE_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))

_BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_STAT_COLUMNS = (*_BASE_STAT_COLUMNS, "n_lines", "n_capitals", "n_non_letters")
_GLOBAL_GROUP = "*"


def evaluate_quality(
    documents: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return text statistics and the `base_failed` and `kept` flags for each row.

    The base rules reject texts with fewer than 20 words or over 30% of words in repeated n-grams.
    These texts, including null and empty ones, are excluded from fitting and have a null
    `distance`. The rest are kept unless their robust distance exceeds the threshold. A null
    language or source is a regular grouping value, duplicate rows all count, and ids may be null.
    Other columns are ignored, and empty input produces empty output. Full texts are scanned once
    and never shuffled.
    """
    group_key = F.to_json(
        F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    )
    texts = documents.select(
        document_key(),
        group_key.alias("group"),
        text_or_empty().cast("binary").alias("text"),
    )
    stats = derive(
        texts, ["text"], text_statistics, ", ".join(f"{n} long" for n in _STAT_COLUMNS)
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    stats = materialize(stats.withColumn("base_failed", base_failed), "statistics")
    features = _build_grouped_features(
        stats.filter(~F.col("base_failed")), min_group_size
    )

    min_stddevs = [
        WORD_LENGTH_MIN_STDDEV,
        *(min_stddev for _, _, min_stddev in RATIO_FEATURES),
    ]
    groups = F.array_distinct(F.array("group", F.lit(_GLOBAL_GROUP)))
    estimates = fit_mcd(
        features.select(F.explode(groups).alias("group"), "point"), min_stddevs
    )
    scored = with_mahalanobis_distance(features, estimates, len(min_stddevs)).select(
        *stats.columns, "distance"
    )
    threshold = math.sqrt(chi_square_quantile(1 - false_alarm_rate, len(min_stddevs)))
    is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(False)).alias("kept")
    results = scored.unionByName(stats.filter("base_failed"), allowMissingColumns=True)
    return results.select(
        "document.doc_id",
        *_BASE_STAT_COLUMNS,
        "base_failed",
        is_inlier,
        "distance",
        "document",
    )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the `_STAT_COLUMNS` counts for UTF-8 text, splitting words on ASCII whitespace."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    characters = text.translate(None, _SPACE_AND_CONTINUATIONS)
    n_symbols, n_capitals, n_non_letters = (
        len(characters) - len(characters.translate(None, char_class))
        for char_class in (_SYMBOLS, _CAPITALS, _NON_LETTERS)
    )
    repetition_counts = len(lines) - len(set(lines)), _count_repeated_ngram_words(words)
    return (
        len(words),
        len(characters),
        n_symbols,
        *repetition_counts,
        len(lines),
        n_capitals,
        n_non_letters,
    )


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    shifted = [words[start:] for start in range(WINDOW_WORDS)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    n_covered = covered_until = 0
    for start, ngram in enumerate(zip(*shifted)):
        if ngram_counts[ngram] > 1:
            n_covered += min(WINDOW_WORDS, start + WINDOW_WORDS - covered_until)
            covered_until = start + WINDOW_WORDS
    return n_covered


def _build_grouped_features(stats: DataFrame, min_group_size: int) -> DataFrame:
    """Add the feature vector as `point` and reassign small groups to the global `group`.

    Mean word length is log-transformed and ratios use the arcsine square root transform, which
    brings their distributions closer to normal.
    """
    feature_vector = F.array(
        F.log(F.col("word_chars") / F.col("n_words")),
        *(
            F.asin(F.sqrt(F.col(numerator) / F.col(denominator)))
            for numerator, denominator, _ in RATIO_FEATURES
        ),
    )
    group = F.when(F.col("count") >= min_group_size, F.col("group")).otherwise(
        _GLOBAL_GROUP
    )
    group_sizes = materialize(stats.groupBy("group").count(), "group-sizes")
    stats_with_sizes = skew_aware_lookup(stats, group_sizes, ["group"], "count")
    return materialize(
        stats_with_sizes.withColumns({"group": group, "point": feature_vector}),
        "points",
    )
