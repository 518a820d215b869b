import numpy as np
import pytest

from adtally.llm import corpus, queries
from adtally.llm.mixing import Mix, fit_classifier, fit_rates, resample, sampling_rates
from tests.llm.support import (
    to_multiset,
    documents,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)

MIX = Mix({"en": 1, "de": 2, "fr": 1, "absent": 5})


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, domain string")


def compute_expected_shares(rates):
    tokens_by_domain = {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)
        for domain in rates[0].posteriors
    }
    return {
        domain: count / sum(row.n_tokens for row in rates)
        for domain, count in tokens_by_domain.items()
    }


@pytest.fixture(scope="module")
def rows():
    languages = ["en"] * 6 + ["de"] * 2 + ["fr"] * 2
    return [
        (i, generate_prose(60 + i % 50, i, languages[i % 10]), languages[i % 10])
        for i in range(300)
    ]


@pytest.fixture(scope="module")
def classifier(spark, rows):
    edge_case_labels = [(0, "en"), (1, None), (None, "de"), (2, "other"), (12345, "fr")]
    labels_df = make_labels_df(
        spark, [(doc_id, lang) for doc_id, _, lang in rows[:150]] + edge_case_labels
    )
    docs = documents(spark, with_edge_case_rows(rows), clashing=True)
    return fit_classifier(docs, labels_df, list(MIX.weights), rows_per_domain=25)


def test_sampling_rates_meet_targets_and_are_applied_by_resample(
    spark, rows, classifier, at_scale
):
    extra_rows = [(500, "in in"), (501, generate_prose(30_000, 1))]
    docs = documents(spark, with_edge_case_rows(rows + extra_rows), clashing=True)
    rates = sampling_rates(docs, classifier, MIX).collect()
    rates_by_id = {row.doc_id: row for row in rates}
    assert len(rates) == docs.count()
    assert all(
        rates_by_id[doc_id].posteriors[lang] > 0.9 for doc_id, _, lang in rows[150:]
    )
    assert min(rates_by_id[500].posteriors[lang] for lang in ("en", "de")) > 0.2
    assert list(rates_by_id[9000].posteriors.values()) == pytest.approx([1 / 3] * 3)
    assert compute_expected_shares(rates) == pytest.approx(
        {"en": 0.25, "de": 0.5, "fr": 0.25}, abs=1e-3
    )
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)

    resampled_df = resample(docs, classifier, MIX)
    assert resampled_df.columns == docs.columns
    assert to_multiset(resampled_df.select("doc_id")) == to_multiset(
        (r.doc_id,) for r in rates for _ in range(r.copies)
    )


def test_fit_rates_converges_to_constrained_optimum(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.3] * 3, 60)
    mass = rng.integers(1, 100, 60)
    rows = zip(range(60), mass.tolist(), posteriors.tolist())
    posteriors_df = spark.createDataFrame(
        rows, "id int, mass long, posteriors array<double>"
    ).coalesce(2)
    weights = [0.7, 0.3, 0.0]
    rates_df = fit_rates(
        posteriors_df, weights, Mix({}, max_rate=2.0, tolerance=0, max_steps=20)
    )
    rates = np.array([row.rate for row in rates_df.orderBy("id").collect()])

    domain_mass = mass @ posteriors
    targets = mass.sum() * np.array(weights)
    rate_history = [np.ones(60)]
    for _ in range(5000):
        residuals = (mass * rate_history[-1]) @ posteriors - targets
        rate_history.append(
            np.clip(rate_history[-1] - posteriors @ (residuals / domain_mass), 0, 2)
        )

    def loss(candidate):
        return (((mass * candidate) @ posteriors - targets) ** 2 / domain_mass).sum()

    assert rates == pytest.approx(rate_history[20])
    assert rates.min() == 0 and rates.max() == 2
    assert loss(rates) - loss(rate_history[-1]) < 0.01 * loss(rate_history[0])


def test_underrepresented_domains_reach_target_weights(spark):
    posteriors = np.eye(4) * 0.996 + 0.001
    mass = np.array([9700, 100, 100, 100])
    rows = zip(range(4), mass.tolist(), posteriors.tolist())
    posteriors_df = spark.createDataFrame(
        rows, "id int, mass long, posteriors array<double>"
    ).coalesce(1)
    weights = [0.45, 0.2, 0.2, 0.15]
    rates_df = fit_rates(posteriors_df, weights, corpus.TARGET_MIX)
    rates = np.array([row.rate for row in rates_df.orderBy("id").collect()])
    assert (mass * rates) @ posteriors / mass.sum() == pytest.approx(weights, abs=1e-3)


def test_corpus_is_unchanged_without_labels(spark, rows):
    docs = documents(spark, with_edge_case_rows(rows[:5]))
    empty_classifier = fit_classifier(
        docs, make_labels_df(spark, []), list(MIX.weights)
    )
    assert set(
        to_multiset(
            sampling_rates(docs, empty_classifier, MIX).select("rate", "copies")
        )
    ) == {(1, 1)}


def test_empty_input_returns_no_rates(spark, classifier):
    assert sampling_rates(documents(spark, []), classifier, MIX).isEmpty()


def test_rejects_negative_weights(spark, classifier):
    with pytest.raises(ValueError, match="weights"):
        sampling_rates(documents(spark, []), classifier, Mix({"en": -1}))


def test_mix_matches_target_weights_on_sample_data(spark, usual):
    rates = queries.soft_mixing_rates(spark, usual).collect()
    assert to_multiset((row.doc_id,) for row in rates) == to_multiset(
        read_sample_rows(usual, "documents", "doc_id")
    )
    total_tokens = sum(row.n_tokens for row in rates)
    for domain, weight in corpus.TARGET_MIX.weights.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{domain}"] for row in rates
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=0.01)
