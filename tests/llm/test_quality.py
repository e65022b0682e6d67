"""Test the quality classifier on held-out labels, and how site priors combine with text evidence."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from slipway.llm import queries
from slipway.llm.scoring import quality
from slipway.llm.scoring.quality import classify_quality, filter_by_quality
from slipway.llm.scoring.site_priors import url_host, url_path, with_site_priors
from slipway.llm.scoring.text_features import TextFeatures
from slipway.llm.tables import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import make_df, sort_rows, collect_records, collect_sorted_tuples

LABELS = "doc_id long, quality int, toxic int"
SITES = "host long, path long, junk double"


def test_separates_clean_from_junk_and_toxic_documents_on_holdout_set(spark, large_dir):
    docs, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), 3) == 0
    predictions_df = classify_quality(
        docs, labels_df.filter(~is_held_out), col("source"), col("lang")
    )
    holdout_rows = collect_records(
        predictions_df.join(labels_df.filter(is_held_out), "doc_id")
    )
    assert (
        statistics.mean(
            row["kept"] for row in holdout_rows if row["quality"] and not row["toxic"]
        )
        >= 0.99
    )
    assert (
        statistics.mean(
            row["p_quality"] < 0.5 for row in holdout_rows if not row["quality"]
        )
        >= 0.95
    )
    assert (
        statistics.mean(row["p_toxic"] > 0.5 for row in holdout_rows if row["toxic"])
        >= 0.9
    )


def test_site_prior_dominates_when_text_is_uninformative(spark):
    rng, rows, labels = random.Random(12), [], []
    for doc_id in range(600):
        host = rng.choice(["good", "bad"]) + str(rng.randrange(4))
        is_junk = rng.random() < (0.9 if "bad" in host else 0.1)
        is_short = rng.random() < 0.2
        # Exclamation marks signal synthetic junk. Very short texts look the same in both classes.
        text = (
            generate_text(rng, 3)
            if is_short
            else generate_text(rng, 80).replace(" ", "!! " if is_junk else " ")
        )
        rows.append((doc_id, text, host))
        labels.append((doc_id, int(not is_junk), 0))
    short_texts, long_texts = (
        [generate_text(rng, n_words) for _ in range(10)] for n_words in (3, 80)
    )
    test_rows = [
        (text, host)
        for texts, host in (
            (short_texts, "good0"),
            (short_texts, "bad0"),
            (long_texts, "bad1"),
        )
        for text in texts
    ]
    rows += [(doc_id, *row) for doc_id, row in enumerate(test_rows, 1_000)]
    predictions_df = classify_quality(
        documents(spark, rows), make_df(spark, LABELS, labels), col("source"), lit("")
    )

    probs = [
        prob
        for _, prob in collect_sorted_tuples(
            predictions_df.filter("doc_id >= 1000"), "doc_id", "p_quality"
        )
    ]
    good_host_probs = probs[:10]
    bad_host_probs = probs[10:20]
    long_text_probs = probs[20:]
    assert all(
        good > bad for good, bad in zip(good_host_probs, bad_host_probs, strict=True)
    )
    assert (
        statistics.median(bad_host_probs)
        < 0.5
        < min(statistics.median(good_host_probs), *long_text_probs)
    )


def expected_site_rates(
    sites: list[tuple], probs: list[float]
) -> list[tuple[float, float]]:
    """Compute reference leave-one-out host and path rates for each document from per-document probabilities."""
    probs_by_host = defaultdict(list)
    probs_by_path = defaultdict(list)
    for site, prob in zip(sites, probs, strict=True):
        probs_by_host[site[0]].append(prob)
        probs_by_path[site].append(prob)

    def estimate_prior_strength(
        groups: list[tuple[list[float], list[float], float]],
    ) -> float:
        excess_variance = scale = 0.0
        for group_probs, parent_probs, parent_rate in groups:
            sampling_variance = (
                parent_rate
                * (1 - parent_rate)
                * (1 - len(group_probs) / len(parent_probs))
            )
            excess_variance += (
                len(group_probs) * (statistics.mean(group_probs) - parent_rate) ** 2
                - sampling_variance
            )
            scale += sampling_variance * (len(group_probs) - 1)
        return (
            min(max(scale / excess_variance - 1, 2), 1e6)
            if excess_variance > 0
            else 1e6
        )

    corpus_rate = (sum(probs) + 0.5) / (len(probs) + 1)
    rates = []
    host_strength = estimate_prior_strength(
        [(group_probs, probs, corpus_rate) for group_probs in probs_by_host.values()]
    )
    path_strength = estimate_prior_strength(
        [
            (group_probs, probs_by_host[host], statistics.mean(probs_by_host[host]))
            for (host, _), group_probs in probs_by_path.items()
        ]
    )
    for i, site in enumerate(sites):
        same_path_probs = [
            probs[j] for j, other in enumerate(sites) if other == site and j != i
        ]
        other_path_probs = [
            probs[j]
            for j, other in enumerate(sites)
            if other[0] == site[0] and other != site
        ]
        weights = (
            [path_strength / (len(same_path_probs) + path_strength)]
            * len(same_path_probs)
            + [1] * len(other_path_probs)
            + [host_strength]
        )
        host_rate = statistics.fmean(
            [*same_path_probs, *other_path_probs, corpus_rate], weights
        )
        rates.append(
            (
                host_rate,
                statistics.fmean(
                    [*same_path_probs, host_rate],
                    [1] * len(same_path_probs) + [path_strength],
                ),
            )
        )
    return rates


def test_rates_and_posteriors_match_reference_implementation(spark, monkeypatch):
    rng = random.Random(15)
    sites = []
    texts = []
    labels = []
    models = {}
    for doc_id in range(400):
        host = rng.choice([None, *"abcdefg"])
        path = rng.choice([None, "news", "news", "shop"])
        is_junk = rng.random() < 0.1 + 0.5 * (host in ("a", "b", None)) + 0.3 * (
            path == "shop"
        )
        is_toxic = rng.random() < (0.6 if host == "c" else 0.1)
        # Exclamation marks signal junk and a placeholder word signals toxicity. Very short texts have neither.
        text = (
            generate_text(rng, 40).replace(" ", "!! " if is_junk else " ")
            + " zorblat" * 3 * is_toxic
        )
        sites.append((host, path) if doc_id % 50 else (f"lone{doc_id}", path))
        texts.append(text if doc_id % 4 else generate_text(rng, 2))
        labels.append((doc_id, int(not is_junk), int(is_toxic)))
    original_fit = quality.fit_classifier
    monkeypatch.setattr(
        quality,
        "fit_classifier",
        lambda *args: models.update(original_fit(*args)) or models,
    )
    rows = [(doc_id, texts[doc_id], *site) for doc_id, site in enumerate(sites)]
    docs = make_df(spark, "doc_id long, text string, site string, folder string", rows)
    predictions_df = classify_quality(
        docs, make_df(spark, LABELS, labels[:300]), col("site"), col("folder")
    )
    actual = predictions_df.orderBy("doc_id").toArrow().to_pydict()

    def compute_expected_probs(defect: str) -> tuple[list[float], ...]:
        def posterior(prior: float, evidence: float) -> float:
            return prior * math.exp(evidence) / (prior * math.exp(evidence) + 1 - prior)

        evidence = models[defect].evidence(TextFeatures.of(pa.array(texts))).tolist()
        text_probs = [
            posterior(models[defect].base_rate, doc_evidence)
            for doc_evidence in evidence
        ]
        host_rates, path_rates = zip(
            *expected_site_rates(sites, text_probs), strict=True
        )
        return (
            list(map(posterior, path_rates, evidence)),
            text_probs,
            host_rates,
            path_rates,
        )

    junk_probs, (toxic_probs, *_) = compute_expected_probs(
        "junk"
    ), compute_expected_probs("toxic")
    for column, probs in zip(
        ("p_quality", "text_quality", "host_quality", "path_quality"),
        junk_probs,
        strict=True,
    ):
        assert actual[column] == pytest.approx([1 - prob for prob in probs], abs=1e-6)
        assert max(probs) - min(probs) > 0.2
    assert actual["p_toxic"] == pytest.approx(toxic_probs, abs=1e-6)
    assert actual["kept"] == [
        max(probs) <= 0.5 for probs in zip(junk_probs[0], toxic_probs, strict=True)
    ]


def test_sparse_sites_are_shrunk_toward_parent_rate(spark):
    rng = random.Random(13)
    rows = [
        (host, 10 * host + path, float(rng.random() < rate))
        for host in range(1, 41)
        for path, rate in enumerate([0.1, 0.3] if host % 2 else [0.7, 0.9])
        for _ in range(100)
    ]
    rows += [(0, 0, 1.0)] * 2 + [(99, 990, 1.0), (1, 19, 1.0), (2, 29, 1.0)]
    priors_df = with_site_priors(make_df(spark, SITES, rows), ["junk"])
    rates = dict(
        collect_sorted_tuples(priors_df.groupBy("path").agg(avg("junk_path_rate")))
    )
    assert [rates[path] for path in (10, 21)] == pytest.approx([0.1, 0.9], abs=0.1)
    assert [rates[path] for path in (19, 29, 990)] == pytest.approx(
        [0.2, 0.8, 0.5], abs=0.08
    )
    # One other junk document on the site raises the host rate from 1/2 to about 2/3, and the path rate slightly more.
    assert rates[0] == pytest.approx(0.7, abs=0.02)


def test_sites_differing_only_by_sampling_noise_get_corpus_rate(spark):
    rng = random.Random(14)
    rows = [
        (site // 2, site, float(rng.random() < 0.3))
        for site in range(400)
        for _ in range(10)
    ]
    rates = [
        rate
        for (rate,) in collect_sorted_tuples(
            with_site_priors(make_df(spark, SITES, rows), ["junk"]), "junk_path_rate"
        )
    ]
    assert statistics.stdev(rates) < 0.04


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Club.example/news/1?x=/y/",
        "http://club.example:80/top.html",
        "not a url",
        None,
    ]
    sites_df = make_df(spark, "url string", zip(urls)).select(
        url_host(col("url")), url_path(col("url"))
    )
    assert collect_sorted_tuples(sites_df) == [
        ("club.example", ""),
        ("club.example", "news"),
        (None, None),
        (None, None),
    ]


def test_edge_case_rows_and_labels_yield_one_prediction_per_row(spark):
    labels = [
        (4, 1, 0),
        (4, 0, None),
        (6, 1, 1),
        (9, None, 0),
        (12, 0, 0),
        (1, 1, 0),
        (None, 0, 1),
        (77, 0, 1),
    ]
    docs = documents(spark, make_edge_case_documents())
    predictions_df = classify_quality(
        docs, make_df(spark, LABELS, labels), col("source"), col("label")
    )
    assert collect_sorted_tuples(predictions_df, "doc_id") == collect_sorted_tuples(
        docs, "doc_id"
    )
    assert all(
        0 <= row["p_quality"] <= 1 and 0 <= row["p_toxic"] <= 1
        for row in collect_records(predictions_df)
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_keeps_all_non_blank_documents_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows)
    filtered_df = filter_by_quality(
        docs, make_df(spark, LABELS, []), col("source"), col("label")
    )
    assert collect_sorted_tuples(filtered_df) == sort_rows(
        row for row in collect_sorted_tuples(docs) if words_of(row[1])
    )


def test_quality_classifier_query_scores_every_document(spark, small_dir):
    predictions_df = queries.quality_classifier(spark, small_dir)
    assert collect_sorted_tuples(predictions_df, "doc_id") == collect_sorted_tuples(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
