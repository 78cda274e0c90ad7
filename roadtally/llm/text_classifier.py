"""A supervised document classifier based on text shape features and discriminative word stems (markers)."""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import to_list_array, rebatch_by_size
from roadtally.llm.frames import materialise, limit_text_batch_size
from roadtally.llm.logistic import fit_logistic
from roadtally.llm.words import normalise_text, utf8_bytes

_CHARACTER_CLASSES = tuple(
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#$%&*+=@^~",
        "|\\_<>{}[]",
        "\n",
    )
)
_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 9
# Stem lengths. A stem is a byte prefix of a word plus its trailing space, so it also matches the word's inflections.
_STEM_BYTES = range(3, 10)
# A marker needs this weighted count per document in one class, and a lower confidence bound of at least this
# ratio to its count per document in the other class.
_MIN_MARKER_SUPPORT = 0.01
_MIN_MARKER_RATIO = 3.0
# Cap on a stem's weighted count per document, so that a single document cannot dominate its class.
_MAX_VOTES = 10
# Stems of the same word are deduplicated by prefix, so collect this many candidates per marker.
_CANDIDATES_PER_MARKER = 30
# Marker counts are normalised to this many words.
_MARKER_SPAN = 1000
# Shape features are divided by this many standard deviations, with a floor, to roughly match the range of a marker.
_DEVIATIONS, _LEAST_SPREAD = 3, 0.05
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TextClassifier:
    """One logistic model per binary label. `weights` has a column per label and produces log-likelihood ratios."""

    labels: tuple[str, ...]
    markers: tuple[bytes, ...]
    weights: np.ndarray
    base_log_odds: tuple[float, ...]

    def evidence(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `evidence`: each label's log-likelihood ratio of 1 to 0, or null if there are no words."""
        texts = df.withColumn("text", utf8_bytes("text"))
        schema = (
            texts.drop("text")
            .withColumn("evidence", F.lit(None).cast("array<double>"))
            .schema
        )
        return texts.mapInArrow(
            partial(_featurise_batches, self.markers, self.weights, "evidence"), schema
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    *,
    max_training_rows: int = 20_000,
    markers_per_label: int = 100,
    ridge: float = 0.1,
) -> TextClassifier:
    """Train a classifier to predict the binary `label_cols` of `labels` from the text in `docs`, joined on doc_id.

    Up to `max_training_rows` labelled ids are sampled by hash, so reruns are deterministic. Identical texts
    are deduplicated and conflicting labels are averaged. Null labels, null ids and texts without words
    are excluded. A label with fewer than two distinct values produces zero evidence.
    """
    label_means = [F.avg(F.col(name).cast("double")).alias(name) for name in label_cols]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(*label_means)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    sample = materialise(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*label_means)
    )
    markers = _select_marker_stems(sample, label_cols, markers_per_label)
    featurised = sample.select(
        F.array(*label_cols).alias("labels"), utf8_bytes("text")
    ).mapInArrow(
        partial(_featurise_batches, markers, None, "features"),
        "labels array<double>, features array<double>",
    )
    with limit_text_batch_size(docs.sparkSession):
        table = (
            featurised.dropna()
            .withColumn("features", F.col("features").cast("array<float>"))
            .toArrow()
        )
    features = _to_matrix(table["features"], 1 + _SHAPE_FEATURES + len(markers))
    models = [
        _fit_label(features, column, ridge)
        for column in _to_matrix(table["labels"], len(label_cols)).T
    ]
    weights, base_log_odds = zip(*models, strict=True)
    return TextClassifier(
        tuple(label_cols), markers, np.column_stack(weights), base_log_odds
    )


def _to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        rows.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )


def _fit_label(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit one label's model, returning weights for the unscaled features and the sample's base log odds.

    The base log odds are subtracted from the intercept.
    """
    is_labelled = ~np.isnan(labels)
    features = features[is_labelled].astype(float)
    labels = labels[is_labelled]
    base_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return np.zeros(features.shape[1]), base_log_odds
    shape_cols = slice(1, 1 + _SHAPE_FEATURES)
    mean = features[:, shape_cols].mean(axis=0)
    scale = np.maximum(_DEVIATIONS * features[:, shape_cols].std(axis=0), _LEAST_SPREAD)
    features[:, shape_cols] = (features[:, shape_cols] - mean) / scale
    weights = fit_logistic(features, labels, ridge)
    weights[shape_cols] /= scale
    weights[0] -= weights[shape_cols] @ mean + base_log_odds
    return weights, base_log_odds


def _select_marker_stems(
    sample: DataFrame, label_cols: Sequence[str], markers_per_label: int
) -> tuple[bytes, ...]:
    """Select the most discriminative stems for each label, deduplicated by prefix within that label."""
    class_weights = F.array(
        *(
            F.coalesce(weight, F.lit(0.0))
            for name in label_cols
            for weight in (1 - F.col(name), F.col(name))
        )
    )
    labelled_texts = sample.select(class_weights.alias("classes"), utf8_bytes("text"))
    class_sums = [
        F.sum(F.col("classes")[index]).alias(f"class_{index}")
        for index in range(2 * len(label_cols))
    ]
    class_sizes = labelled_texts.agg(*class_sums).first()
    stem_counts = materialise(
        labelled_texts.mapInArrow(_count_stems, "stem binary, classes array<double>")
        .groupBy("stem")
        .agg(*class_sums)
    )
    markers = set()
    for class_pair in (
        range(start, start + 2) for start in range(0, len(class_sizes), 2)
    ):
        smoothed_counts = [F.col(f"class_{index}") + 0.5 for index in class_pair]
        rates = [
            count / ((class_sizes[index] or 0) + 1)
            for index, count in zip(class_pair, smoothed_counts, strict=True)
        ]
        log_ratio_lower_bound = F.abs(F.log(rates[1] / rates[0])) - 2 * F.sqrt(
            1 / smoothed_counts[0] + 1 / smoothed_counts[1]
        )
        candidates = stem_counts.filter(
            (F.greatest(*rates) >= _MIN_MARKER_SUPPORT)
            & (log_ratio_lower_bound >= math.log(_MIN_MARKER_RATIO))
        )
        chi_square = F.pow(rates[1] - rates[0], 2) / (
            smoothed_counts[0] + smoothed_counts[1]
        )
        top_stems = candidates.orderBy(F.desc(chi_square), F.desc("stem")).limit(
            _CANDIDATES_PER_MARKER * markers_per_label
        )
        markers.update(
            _deduplicate_by_prefix([bytes(row.stem) for row in top_stems.collect()])[
                :markers_per_label
            ]
        )
    return tuple(sorted(markers))


def _deduplicate_by_prefix(stems: list[bytes]) -> list[bytes]:
    selected: list[bytes] = []
    for stem in stems:
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        ):
            selected.append(stem)
    return selected


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's weighted count per class, partially aggregated within each batch."""
    for batch in rebatch_by_size(batches, "text", 2 * _BATCH_BYTES):
        stems, counts = zip(*map(_stem_votes, batch["text"].to_pylist()), strict=True)
        encoded_stems, class_weights = pa.concat_arrays(
            stems
        ).dictionary_encode(), np.array(batch["classes"].to_pylist())
        stems_per_text, counts = list(map(len, stems)), np.concatenate(counts)
        sums = np.column_stack(
            [
                np.bincount(
                    encoded_stems.indices, counts * weight.repeat(stems_per_text)
                )
                for weight in class_weights.T
            ]
        )
        class_counts = to_list_array(
            sums.ravel().astype(float), np.full(len(sums), class_weights.shape[1])
        )
        yield pa.record_batch(
            {"stem": encoded_stems.dictionary, "classes": class_counts}
        )


def _stem_votes(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a text's stems and their weighted counts: distinct words per stem, normalised by text length and capped.

    Counting distinct words lets stems with many inflections stand out in a small sample, while repetition adds nothing.
    """
    words = normalise_text(text).split()
    word_forms = [word + b" " for word in set(words)]
    stems = [
        form[:size] for size in _STEM_BYTES for form in word_forms if len(form) >= size
    ]
    distinct_stems, counts = pa.array(stems, pa.binary()).value_counts().flatten()
    return distinct_stems, np.minimum(
        _stem_density(counts.to_numpy(), len(words)) / 2, _MAX_VOTES
    )


def _stem_density(counts: np.ndarray | int, n_words: int) -> np.ndarray | float:
    """Normalise counts by text length to offset chance matches in long texts, with smoothing for very short ones."""
    return counts * _MARKER_SPAN / (n_words + _MARKER_SPAN / 4)


def _featurise_batches(
    markers: tuple[bytes, ...],
    weights: np.ndarray | None,
    name: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its feature vector (intercept, shape and markers), multiplied by `weights` if given."""
    compressor = zstandard.ZstdCompressor(level=1)
    automaton = ahocorasick.Automaton()
    for column, stem in enumerate(markers, 1 + _SHAPE_FEATURES):
        automaton.add_word(f" {stem.decode('latin-1')}", column)
    automaton.make_automaton()
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        features = np.zeros((len(batch), 1 + _SHAPE_FEATURES + len(markers)))
        for row, text in zip(features, batch["text"].to_pylist(), strict=True):
            normalised = normalise_text(text)
            if word_counts := Counter(normalised.split()):
                row[: 1 + _SHAPE_FEATURES] = (
                    1,
                    *_extract_shape_features(text, word_counts, compressor),
                )
                marker_counts = (
                    Counter(
                        column
                        for _, column in automaton.iter(
                            f" {normalised.decode('latin-1')} "
                        )
                    )
                    if markers
                    else {}
                )
                for column, count in marker_counts.items():
                    row[column] = math.log1p(_stem_density(count, word_counts.total()))
        values = features if weights is None else features @ weights
        vectors = to_list_array(values.ravel(), np.full(len(batch), values.shape[1]))
        masked_indices = pa.array(np.arange(len(batch)), mask=features[:, 0] == 0)
        yield batch.drop_columns("text").append_column(
            name, vectors.take(masked_indices)
        )


def _extract_shape_features(
    text: bytes, word_counts: Counter[bytes], compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Compute language-independent features: character class frequencies, length and repetition statistics."""
    byte_frequencies = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(
        text
    )
    n_words = word_counts.total()
    lines = text.split(b"\n")
    compression_ratio = min(1.0, len(compressor.compress(text)) / len(text))
    return [
        *(byte_frequencies[char_class].sum() for char_class in _CHARACTER_CLASSES),
        byte_frequencies[0x80:].sum(),
        math.log(n_words),
        n_words**-0.5,
        math.log(len(text) / n_words),
        len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        compression_ratio,
        math.log(compression_ratio),
    ]
