"""Data directory fixtures for the corpus jobs."""

import math
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://ORG",
    "HTTP://A.Example.ORG/en/17?x=/es/",
    "x://com/de/#/fr/",
]
EDGE_CASE_URLS += [
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.com/fr/\r\nx: y",
    "a?b=http://example.org/es",
]


@pytest.fixture(scope="session")
def no_corpus_dir(spark, tmp_path_factory):
    """Return a data directory in which every corpus table is empty."""
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Return a corpus directory with duplicates, empty and very long texts, and nulls in every non-ID column."""
    rng = random.Random(1)
    benchmark_items = [prose(rng, 3), "one", None, "", "the the the"]
    long_text = prose(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{benchmark_items[0]} {long_text}",
        *(prose(rng, 5) for _ in range(20)),
    ]
    pages = [
        None,
        "",
        "<",
        "<p>" + "x" * 996,
        "<p>" + "x" * 997,
        "<p>" + "é" * 499,
        f"<article><p>{long_text}",
    ] * 3
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
        *[[1.0, 2.0]] * 3,
        [-1.0, 0.5],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (index - 5, text, [None, "en"][index % 2], [None, "", "a"][index % 3], None)
            for index, text in enumerate(texts)
        ],
        labels=[
            (doc_id, [None, 1, 1][doc_id % 3], [0, None][doc_id % 2])
            for doc_id in range(-5, 60)
        ],
        benchmark=[*enumerate(benchmark_items, 8), (8, benchmark_items[0])],
        pages=[
            (page_id, EDGE_CASE_URLS[page_id % len(EDGE_CASE_URLS)], html)
            for page_id, html in enumerate(pages)
        ],
        embeddings=[(20 * index, vector, None) for index, vector in enumerate(vectors)],
    )
