"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document copy's virtual finish time is its
source's cumulative word count, including that copy, divided by the source's target. Sorting by finish time
gives a stream in which every segment has the target proportions. The mix is that stream truncated to the budget.

Both running totals use range partitioning, so no step sends all of a source's documents to one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.frames import (
    null_safe_join,
    materialise,
    with_running_total,
    unique_column_name,
)
from roadtally.llm.words import word_count
from roadtally.sources.workspace import stage_to_parquet

_DOCUMENT_KEY = ("doc_id", "source")


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a training mix.

    `sizes` has one row per input row, `targets` one per source, and `stream` one per sampled document copy:
    doc_id, source, size, epoch, finish_time and `reached`, the mix's cumulative word count including that copy.
    """

    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words across copies), source and copies per input row."""
        with_copies = null_safe_join(
            self.sizes, self._copies("copies"), _DOCUMENT_KEY, "left"
        ).fillna({"copies": 0})
        return null_safe_join(with_copies, self.targets, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row once per sampled copy, with all columns. `docs` should be the documents used for the plan."""
        copies_col = unique_column_name("copies", docs.columns)
        repeats = F.explode(F.sequence(F.lit(1), F.col(copies_col)))
        return (
            null_safe_join(docs, self._copies(copies_col), _DOCUMENT_KEY)
            .withColumn(copies_col, repeats)
            .drop(copies_col)
        )

    def _copies(self, output_col: str) -> DataFrame:
        return self.stream.groupBy(*_DOCUMENT_KEY).agg(F.count("*").alias(output_col))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, source and size in words (0 for null text). This is the only scan of the text."""
    return materialise(docs.select(*_DOCUMENT_KEY, word_count("text").alias("size")))


def assign_cyclic_weights(
    sizes: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_running_total(
        sizes.select("source").distinct(),
        [F.asc_nulls_last("source")],
        F.lit(1),
        "rank",
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0
) -> Mix:
    """Allocate `budget_share` times the total word count by `weights` (source, weight), in up to `max_epochs` epochs.

    A source's shortfall is redistributed to the others by weight. Documents are never split, and each source
    ends less than one document away from its target. The result is deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight and documents without words are
    excluded. Rows with the same doc_id and source, including nulls, count as one document and are sampled
    together. Ties in finish time are broken by source. Empty input produces an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("need max_epochs >= 1 and budget_share >= 0")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = stage_to_parquet(
        null_safe_join(
            sources, weights.groupBy("source").agg(weight), ["source"], "left"
        ).fillna({"weight": 0.0})
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = stage_to_parquet(
        with_running_total(
            _with_targets(sources, budget, max_epochs),
            ["source"],
            F.col("source_size"),
            "sizes_so_far",
        )
    )

    copies = (
        sizes.filter(F.col("size") > 0)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
    )
    queue_order = [
        "source",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id"),
        "doc_id",
    ]
    # Derive per-source running totals from one global running total by subtracting the preceding sources' totals.
    cumulative_words = F.col("queued") - max_epochs * (
        F.col("sizes_so_far") - F.col("source_size")
    )
    scheduled = stage_to_parquet(
        null_safe_join(
            with_running_total(copies, queue_order, F.col("size"), "queued"),
            targets,
            ["source"],
        )
        .filter(cumulative_words - F.col("size") < F.col("target"))
        .select(
            *_DOCUMENT_KEY,
            "size",
            "epoch",
            (cumulative_words / F.col("target")).alias("finish_time")
        )
    )
    stream = with_running_total(
        scheduled,
        ["finish_time", "source", "epoch", "doc_id"],
        F.col("size"),
        "reached",
    )
    return Mix(
        sizes, targets.drop("sizes_so_far"), stream.filter(F.col("reached") <= budget)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's target by water-filling: its weight times a common level, capped at its capacity.

    The level rises until no more sources saturate. Each iteration collects one row, regardless of source count.
    """
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, n_saturated = 0.0, -1
    while True:
        saturated = weight * level >= capacity
        count, allocated, remaining_weight = sources.agg(
            F.count_if(saturated),
            F.sum(F.when(saturated, capacity).otherwise(0)),
            F.sum(F.when(~saturated, weight)),
        ).first()
        if count <= n_saturated or not remaining_weight:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = (budget - allocated) / remaining_weight
        n_saturated = count
