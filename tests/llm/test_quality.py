"""Tests for the quality classifier on held-out labels, and for the effect of site priors."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.llm.jobs import REQUIRED_LABELS
from roadtally.llm.quality import score_documents, with_site_priors
from roadtally.llm.tables import read_table
from roadtally.llm.text_classifier import fit_classifier
from roadtally.llm.urls import url_host, url_section
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import TABLE_SCHEMAS, prose, make_texts_df, generate_words

SOFT_LABELS_SCHEMA = "host STRING, path STRING, chance DOUBLE"


def priors_by_site(spark, rows):
    priors_df = with_site_priors(
        make_df(spark, rows, SOFT_LABELS_SCHEMA), [F.col("chance")]
    )
    return {
        (host, path): prior
        for host, path, prior in collect_rows(
            priors_df.groupBy("host", "path").avg("prior_0")
        )
    }


def test_predicts_held_out_labels_and_keeps_clean_documents(spark, sample_dir):
    # The smaller sample has only a handful of toxic texts in most of its languages.
    docs_df, labels_df = (
        read_table(spark, Path(sample_dir).with_name("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    classifier = fit_classifier(
        docs_df, labels_df.filter(~is_held_out), list(REQUIRED_LABELS)
    )
    scored_df = score_documents(
        docs_df, classifier, REQUIRED_LABELS, host=F.col("source"), path=F.col("lang")
    )
    metrics_df = scored_df.join(labels_df.filter(is_held_out), "doc_id").selectExpr(
        "avg(int(round(quality_posterior) = quality))",
        "avg(int(round(toxic_posterior) = toxic))",
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
    )
    assert min(metrics_df.first()) >= 0.97


def test_rejects_unseen_toxic_documents_with_small_training_set(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    classifier = fit_classifier(
        docs_df, labels_df.filter(~is_held_out), list(REQUIRED_LABELS)
    )
    scored_df = score_documents(
        docs_df, classifier, REQUIRED_LABELS, host=F.col("source"), path=F.col("lang")
    )
    metrics_df = scored_df.join(labels_df.filter(is_held_out), "doc_id").selectExpr(
        "avg(int(NOT kept)) FILTER (WHERE toxic = 1)",
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
    )
    assert min(metrics_df.first()) >= 0.9


def test_learns_inflected_insult_from_few_examples_despite_mentions_in_long_clean_texts(
    spark,
):
    # "zonkra" is a made-up insult.
    def make_text_with_insults(n_sentences, n_insults):
        words = prose(rng, n_sentences).split()
        for suffix in generate_words(rng, n_insults):
            words.insert(rng.randrange(1, len(words)), f"zonkra{suffix}")
        return " ".join(words)

    rng = random.Random(5)
    doc_specs = [(25, 6, 1)] * 4 + [(400, 1, 0)] * 30 + [(25, 0, 0)] * 120
    docs_df = make_texts_df(
        spark,
        [
            (doc_id, make_text_with_insults(*spec[:2]))
            for doc_id, spec in enumerate(doc_specs * 2)
        ],
    )
    labels_df = make_df(
        spark,
        [(doc_id, spec[2]) for doc_id, spec in enumerate(doc_specs)],
        "doc_id BIGINT, toxic INT",
    )
    classifier = fit_classifier(docs_df, labels_df, ["toxic"])
    scored_df = score_documents(
        docs_df, classifier, {"toxic": False}, host=F.lit(None), path=F.lit(None)
    )
    rejected_unseen_df = scored_df.filter(
        (F.col("doc_id") >= len(doc_specs)) & ~F.col("kept")
    )
    assert_rows_equal(
        rejected_unseen_df.select("doc_id"),
        [(len(doc_specs) + doc_id,) for doc_id in range(4)],
    )


def test_priors_shrink_to_parent_level_for_sparse_sites_but_not_large_sites(spark):
    rng = np.random.default_rng(2)
    rows = []
    for host in range(40):
        host_rate = rng.beta(3, 3)
        for path in range(3):
            path_rate = rng.beta(8 * host_rate, 8 * (1 - host_rate))
            rows += [
                (f"host{host}", f"path{path}", float(draw < path_rate))
                for draw in rng.random(30)
            ]
    rows += [("spam", "large", 0.0)] * 300 + [
        ("spam", "new", 1.0),
        ("new", "new", 0.0),
        (None, None, None),
    ]
    rows += (
        [("sound", "large", 1.0)] * 300
        + [("sound", "few", 0.0)] * 3
        + [("sound", None, 0.0)] * 60
    )
    priors = priors_by_site(spark, rows)
    corpus_rate = np.mean([row[2] for row in rows if row[2] is not None])
    assert priors["new", "new"] == pytest.approx(corpus_rate, abs=1e-4)
    assert priors["spam", "large"] < 0.03 and priors["spam", "new"] < 0.03
    assert (
        priors["sound", None]
        < 0.05
        < 0.2
        < priors["sound", "few"]
        < 0.95
        < priors["sound", "large"]
    )
    assert priors[None, None] is None


def test_priors_match_corpus_rate_when_sites_differ_only_by_sampling_noise(spark):
    rng = random.Random(4)
    rows = [
        (
            f"host{rng.randrange(50)}",
            f"path{rng.randrange(3)}",
            float(rng.random() < 0.8),
        )
        for _ in range(3000)
    ]
    assert list(priors_by_site(spark, rows).values()) == pytest.approx(
        [0.8] * 150, abs=0.05
    )


def test_site_prior_changes_borderline_but_not_confident_predictions(spark):
    rng = random.Random(7)
    borderline_text = "Bade fi!! GO"
    clean_texts = [prose(rng, 8) for _ in range(60)]
    junk_texts = [prose(rng, 8).upper().replace(" ", "!! ") for _ in range(60)]
    texts = [
        *clean_texts,
        *junk_texts,
        *(f"{borderline_text}{letter}" for letter in "ABCDEFGHIJ"),
        borderline_text + "K",
        borderline_text + "K",
    ]
    sites = ["good"] * 59 + ["bad"] * 60 + ["good"] + ["other"] * 10 + ["good", "bad"]
    rows = [
        (doc_id, text, f"https://{site}.example/news/{doc_id}")
        for doc_id, (text, site) in enumerate(zip(texts, sites, strict=True))
    ]
    docs_df = make_df(spark, rows, "doc_id BIGINT, text STRING, url STRING")
    labels_df = make_df(
        spark, enumerate([1] * 60 + [0] * 60 + [0, 1] * 5), "doc_id BIGINT, quality INT"
    )
    classifier = fit_classifier(docs_df, labels_df, ["quality"])
    scored_df = score_documents(
        docs_df,
        classifier,
        {"quality": True},
        host=url_host("url"),
        path=url_section("url"),
    )
    is_kept_by_id = dict(collect_rows(scored_df.select("doc_id", "kept")))
    assert [is_kept_by_id[doc_id] for doc_id in (59, 119, 130, 131)] == [
        True,
        False,
        True,
        False,
    ]


def test_keeps_all_rows_with_words_when_labels_are_missing(spark):
    docs_df = make_texts_df(
        spark, [(1, "a"), (1, "a"), (None, "b " * 100_000), (2, None), (3, " ?! ")]
    )
    classifier = fit_classifier(
        docs_df,
        make_df(spark, [(1, None, None), (None, 0, 1)], TABLE_SCHEMAS["labels"]),
        list(REQUIRED_LABELS),
    )
    scored_df = score_documents(
        docs_df, classifier, REQUIRED_LABELS, host=F.lit(None), path=F.col("host")
    )
    assert_rows_equal(
        scored_df.select("doc_id", "kept"),
        [(1, True), (1, True), (None, True), (2, False), (3, False)],
    )
