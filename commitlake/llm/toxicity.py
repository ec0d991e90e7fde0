"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation confirms toxic texts but rarely clean ones, so no text is used as a negative example. The
model's features are the densities of terms (words and their stems) over the full text.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.corpus import text_or_empty
from commitlake.llm.pu_learning import SparseDataset, fit_nnpu, sigmoid
from commitlake.llm.workers import derive
from commitlake.sources.scratch import materialize
from commitlake.sources.shipping import ship_library

THRESHOLD = 0.3
STEM_CHARS = 5

# These limits apply only to training, not to scoring.
MAX_POSITIVES = 10_000
MAX_UNLABELLED = 30_000
MAX_TERMS = 20_000

# Feature selection thresholds: the log-likelihood ratio for a term being denser in toxic texts
# than in the corpus, and the estimated fraction of its total density that comes from toxic texts.
MIN_EVIDENCE = 3.0
MIN_PRECISION = 0.3

# Smoothing added to every word count, so that a single word cannot flag a short text as toxic.
PADDING_WORDS = 200

# Densities are summed as fixed-point integers, so that totals do not depend on row order.
_DENSITY_UNITS = 1 << 20

_WORD_PATTERN = re.compile(r"\w{1,40}")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with a weight for each of at most `MAX_TERMS` terms."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Return the toxicity probability, which is below the threshold if no model term occurs."""
        densities = compute_term_densities(text, self.weights)
        return float(
            sigmoid(
                self.bias
                + sum(self.weights[term] * densities[term] for term in densities)
            )
        )


def train_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit as in `train`, with all documents as unlabelled and those with `toxic` = 1 as positives.

    Labels of 0 are used only to estimate the class prior over the distinct labelled texts. Null
    labels are ignored, and a text with multiple labels is positive if any of them is 1.
    """
    texts_df = documents.select(
        "doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash")
    )
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("is_toxic")
    ).dropna()
    labels_by_text = texts_df.join(valid_labels_df, "doc_id").groupBy("text_hash")
    labels_by_text = materialize(
        labels_by_text.agg(F.bool_or("is_toxic").alias("is_toxic")), "verdicts"
    )
    toxic_count, labelled_count = labels_by_text.agg(
        F.count_if("is_toxic"), F.count("*")
    ).first()

    sampled_hashes_df = (
        labels_by_text.filter("is_toxic").orderBy("text_hash").limit(max_positives)
    )
    positive_df = texts_df.join(
        F.broadcast(sampled_hashes_df), "text_hash", "left_semi"
    )
    return _fit(
        positive_df,
        _sample_documents(documents, max_unlabelled),
        (toxic_count + 0.5) / (labelled_count + 1),
    )


def train(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a model on toxic and unlabelled `text`; `prior` is the toxic fraction of the latter.

    Each input is sampled by text hash to roughly its limit and deduplicated. Feature selection runs
    in Spark, and only the selected terms' densities are collected. If either input is empty, there
    is nothing to learn and the model scores every text 0.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    return _fit(
        _sample_documents(positive_df, max_positives),
        _sample_documents(unlabelled_df, max_unlabelled),
        prior,
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the toxicity score of the full `text`, without a shuffle.

    Other columns, including their nulls, pass through and do not affect the score. Null text is
    treated as empty, and duplicate rows get identical scores.
    """
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            (broadcast_model.value.score(text.as_py()) for text in texts), pa.float64()
        )

    return documents.withColumn(output_col, score(text_or_empty()))


def extract_terms(text: str) -> list[str]:
    """Return the lowercased words of a text, followed by their stems."""
    words = _WORD_PATTERN.findall(text.lower())
    return words + [f"{word[:STEM_CHARS]}-" for word in words]


def compute_term_densities(
    text: str, vocabulary: Mapping[str, object] | None = None
) -> dict[str, float]:
    """Return each term's approximate frequency per 100 words, capped at 1.

    If `vocabulary` is given, only its terms are included. Length normalization is sublinear, so
    that a toxic passage is not easily diluted by a long text.
    """
    terms = extract_terms(text)
    length_norm = ((len(terms) / 2 + PADDING_WORDS) / 100) ** 0.8
    counts = Counter(
        terms if vocabulary is None else filter(vocabulary.__contains__, terms)
    )
    return {term: min(count / length_norm, 1.0) for term, count in counts.items()}


def _sample_documents(documents: DataFrame, sample_size: int) -> DataFrame:
    hash_bucket = F.pmod(F.xxhash64(text_or_empty()), F.lit(max(documents.count(), 1)))
    return documents.filter(hash_bucket < sample_size)


def _fit(
    positive_df: DataFrame, unlabelled_df: DataFrame, prior: float
) -> ToxicityModel:
    positive_texts_df, unlabelled_texts_df = (
        df.select(
            F.lit(is_positive).alias("is_positive"), text_or_empty().alias("text")
        )
        for df, is_positive in ((positive_df, True), (unlabelled_df, False))
    )
    sample_df = materialize(
        positive_texts_df.union(unlabelled_texts_df).distinct(), "training-texts"
    )
    sample_sizes = sample_df.agg(
        F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    ).first()
    if not all(sample_sizes):
        return ToxicityModel({}, -math.inf)
    terms = _select_terms(sample_df, *sample_sizes, prior)
    weights, bias = fit_nnpu(
        _build_training_set(sample_df, terms), prior, max_base_rate=THRESHOLD / 2
    )
    return ToxicityModel({t: w for t, w in zip(terms, weights.tolist()) if w > 0}, bias)


def _select_terms(
    sample_df: DataFrame, positive_count: int, unlabelled_count: int, prior: float
) -> list[str]:
    """Select terms that are significantly denser in toxic texts, ranked by log-likelihood ratio.

    Document frequency would be misleading, because a long text contains nearly every term.
    """

    def compute_density_arrays(text: str) -> tuple[list[str], list[float]]:
        densities = compute_term_densities(text)
        return list(densities), list(densities.values())

    def sum_density(condition: Column) -> Column:
        scaled_density = F.when(
            condition, F.ceil(F.col("density") * _DENSITY_UNITS)
        ).otherwise(0)
        return F.sum(scaled_density) / _DENSITY_UNITS

    densities_df = derive(
        sample_df,
        ["text"],
        compute_density_arrays,
        "term array<string>, density array<float>",
    )
    term_totals_df = (
        densities_df.select("is_positive", F.inline(F.arrays_zip("term", "density")))
        .groupBy("term")
        .agg(
            sum_density(densities_df.is_positive).alias("toxic"),
            sum_density(~densities_df.is_positive).alias("other"),
        )
    )
    toxic_density = F.col("toxic")
    unlabelled_density = F.col("other")
    pooled_rate = (toxic_density + unlabelled_density) / (
        positive_count + unlabelled_count
    )
    log_likelihood_ratio = sum(
        F.coalesce(density * F.log(density / size / pooled_rate), F.lit(0.0))
        for density, size in (
            (toxic_density, positive_count),
            (unlabelled_density, unlabelled_count),
        )
    )
    is_precise = (
        prior * toxic_density / positive_count
        >= max(MIN_PRECISION, prior) * unlabelled_density / unlabelled_count
    )
    selected_df = term_totals_df.filter(
        is_precise & (log_likelihood_ratio >= MIN_EVIDENCE)
    ).orderBy(log_likelihood_ratio.desc(), "term")
    return [row.term for row in selected_df.limit(MAX_TERMS).collect()]


def _build_training_set(sample_df: DataFrame, terms: list[str]) -> SparseDataset:
    """Collect term densities into a sparse dataset, with row order independent of partitioning."""
    term_to_index = {term: index for index, term in enumerate(terms)}

    def extract_features(text: str) -> tuple[list[int], list[float]]:
        densities = compute_term_densities(text, term_to_index)
        return [term_to_index[term] for term in densities], list(densities.values())

    keyed_df = sample_df.withColumn("order", F.xxhash64("text", "is_positive"))
    table = derive(
        keyed_df, ["text"], extract_features, "columns array<int>, values array<float>"
    ).toArrow()
    table = table.sort_by("order").combine_chunks()
    return SparseDataset(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        table["is_positive"].to_numpy(),
        len(terms),
    )
