"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with host and path priors.

Each host's label rate is modelled as a beta distribution centred on the corpus rate, and each path's as one
centred on its host's rate. Both concentrations are estimated from all documents by the method of moments.
A document's prior is the posterior rate of its path, which is then updated with the classifier's evidence.
Sparse sites shrink towards their parent level, and site effects count only as far as sites actually differ.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.frames import null_safe_join, materialise
from roadtally.llm.text_classifier import TextClassifier
from roadtally.sources.workspace import stage_to_parquet

# Bounds on prior strength as a pseudo-count: at least one document, and capped for numerical stability.
_WEAKEST, _STRONGEST = 1.0, 1e6
_MIN_PROBABILITY = 1e-6


def score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    required_labels: Mapping[str, bool],
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row, returning doc_id, kept, and `<label>_evidence`, `<label>_prior` and `<label>_posterior`.

    A row is kept if every label in `required_labels` has its required value with a posterior of at least `threshold`.
    `host` and `path` define the hierarchy; for web pages, see `urls.url_host` and `urls.url_section`.

    A null host or path forms its own group. A text that is null or has no letters or digits gets null evidence
    and posteriors, is excluded from site statistics and is not kept. Duplicate rows get the same scores and
    are counted separately. Other columns are ignored, and empty input produces an empty result.
    """
    site_docs = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        "text",
    )
    scored = materialise(classifier.evidence(site_docs))
    evidence = [F.col("evidence")[index] for index in range(len(classifier.labels))]
    soft_labels = [
        _sigmoid(log_ratio + log_odds)
        for log_ratio, log_odds in zip(evidence, classifier.base_log_odds, strict=True)
    ]
    score_cols = {}
    for index, label in enumerate(classifier.labels):
        prior = F.col(f"prior_{index}")
        score_cols[f"{label}_evidence"] = evidence[index]
        score_cols[f"{label}_prior"] = prior
        score_cols[f"{label}_posterior"] = _sigmoid(
            evidence[index] + F.log(prior / (1 - prior))
        )
    match_probs = [
        (
            score_cols[f"{label}_posterior"]
            if value
            else 1 - score_cols[f"{label}_posterior"]
        )
        for label, value in required_labels.items()
    ]
    keep_condition = reduce(
        and_, (prob >= threshold for prob in match_probs), F.col("evidence").isNotNull()
    )
    return with_site_priors(scored, soft_labels).select(
        "doc_id",
        keep_condition.alias("kept"),
        *(column.alias(name) for name, column in score_cols.items()),
    )


def with_site_priors(df: DataFrame, soft_labels: Sequence[Column]) -> DataFrame:
    """Add `prior_<n>` for each soft label: its expected value given the other rows of the same `host` and `path`.

    The host rate excludes the row's path and the path rate excludes the row itself, to avoid double counting.
    Sites are aggregated before the shuffle, and only one row of totals per level is collected to the driver.
    """
    label_indices = range(len(soft_labels))
    sums = [F.sum(prob).alias(f"sum_{index}") for index, prob in enumerate(soft_labels)]
    squares = [
        F.sum(prob * prob).alias(f"squares_{index}")
        for index, prob in enumerate(soft_labels)
    ]
    path_stats = stage_to_parquet(
        df.groupBy("host", "path")
        .agg(F.count(soft_labels[0]).alias("n"), *sums, *squares)
        .filter(F.col("n") > 0)
    )
    corpus_stats = path_stats.agg(
        *(F.sum(name).alias(name) for name in path_stats.columns[2:])
    ).first()
    if not corpus_stats["n"]:
        return df.withColumns(
            {f"prior_{index}": F.lit(None).cast("double") for index in label_indices}
        )
    corpus_rates = [
        corpus_stats[f"sum_{index}"] / corpus_stats["n"] for index in label_indices
    ]
    variances = [
        corpus_stats[f"squares_{index}"] / corpus_stats["n"] - corpus_rates[index] ** 2
        for index in label_indices
    ]

    total_cols = ["n", *(f"sum_{index}" for index in label_indices)]
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in total_cols)
    )
    host_strengths = _estimate_prior_strengths(
        host_stats, [F.lit(rate) for rate in corpus_rates], variances
    )
    host_rates = {
        f"host_rate_{index}": _smoothed_rate(
            F.col(f"host_sum_{index}") - F.col(f"sum_{index}"),
            F.col("host_n") - F.col("n"),
            F.lit(corpus_rates[index]),
            strength,
        )
        for index, strength in enumerate(host_strengths)
    }
    host_totals = host_stats.withColumnsRenamed(
        {name: f"host_{name}" for name in total_cols}
    )
    site_stats = stage_to_parquet(
        null_safe_join(path_stats, host_totals, ["host"])
        .withColumns(host_rates)
        .select("host", "path", *total_cols, *host_rates)
    )

    path_strengths = _estimate_prior_strengths(
        site_stats, [F.col(name) for name in host_rates], variances
    )
    priors = {
        f"prior_{index}": _smoothed_rate(
            F.col(f"sum_{index}") - soft_labels[index],
            F.col("n") - 1,
            F.col(f"host_rate_{index}"),
            strength,
        )
        for index, strength in enumerate(path_strengths)
    }
    return (
        null_safe_join(df, site_stats, ["host", "path"], "left")
        .withColumns(priors)
        .select(*df.columns, *priors)
    )


def _estimate_prior_strengths(
    group_stats: DataFrame, parent_rates: Sequence[Column], variances: Sequence[float]
) -> list[float]:
    """Estimate the strength of the parent-level prior for each label, as a pseudo-count of documents.

    With intra-class correlation r, the mean of a group of size n has (1 + (n - 1) r) / n times the
    variance of a single document. The beta prior with that correlation has concentration 1 / r - 1.
    """
    n = F.col("n")
    sum_sq_exprs = [
        F.sum(F.pow(F.col(f"sum_{index}") - n * rate, 2) / n)
        for index, rate in enumerate(parent_rates)
    ]
    n_groups, n_rows, *between_sums_sq = group_stats.agg(
        F.count("*"), F.sum(n), *sum_sq_exprs
    ).first()
    strengths = []
    for sum_sq, variance in zip(between_sums_sq, variances, strict=True):
        excess = sum_sq - n_groups * variance
        strength = (
            (n_rows - n_groups) * variance / excess - 1
            if excess > 0 and n_rows > n_groups
            else _STRONGEST
        )
        strengths.append(min(max(strength, _WEAKEST), _STRONGEST))
    return strengths


def _smoothed_rate(
    total: Column, count: Column, parent_rate: Column, strength: float
) -> Column:
    """Return the posterior mean of a rate, bounded away from 0 and 1."""
    rate = (total + strength * parent_rate) / (count + strength)
    return _MIN_PROBABILITY + rate * (1 - 2 * _MIN_PROBABILITY)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
