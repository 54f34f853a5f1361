"""Document rates against a plain solver, and mixtures of corpora that lack a domain."""

import random
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwatch.llm import mixing


def fitted(spark, tokens, chances, shares):
    """(rates, domain tokens) by the library, for made-up probabilities."""
    domains = tuple("abcd"[: len(shares)])
    rows = [(i, int(n), *map(float, p)) for i, (n, p) in enumerate(zip(tokens, chances))]
    table = spark.createDataFrame(rows, "id long, n_tokens long, " + ", ".join(f"{d} double" for d in domains)).repartition(3)
    names = [F.col(d) for d in domains]
    steps = mixing.fit_steps(table, domains, dict(zip(domains, shares)), close=1e-4)
    got = table.select("id", mixing.rate_of(names, steps, F.col("n_tokens")).alias("rate")).orderBy("id").collect()
    rates = np.array([row.rate for row in got])
    return rates, chances.T @ (tokens * rates)


def drawn(seed, size, domains, sharpness):
    draw = np.random.default_rng(seed)
    return draw.integers(1, 500, size), np.round(draw.dirichlet([sharpness] * domains, size), 3)


@pytest.mark.parametrize("shares", [(0.6, 0.4), (0.36, 0.34, 0.3), (0.26, 0.26, 0.25, 0.23)])
def test_rates_are_the_nearest_to_one(spark, shares):
    """Where no rate reaches zero, one linear system gives the rates that match the targets and change least."""
    tokens, chances = drawn(1, 200, len(shares), 0.5)
    rates, totals = fitted(spark, tokens, chances, shares)
    now = chances.T @ tokens
    goal = now[0] / shares[0] * np.array(shares)
    plain = 1 + chances @ np.linalg.solve(chances.T @ (chances * tokens[:, None]), goal - now)
    assert plain.min() > 0 and np.abs(rates - plain).max() < 0.01
    assert np.abs(totals - goal).max() < 2e-4 * goal.sum()


def test_rates_stay_nonnegative_like_the_plain_solver(spark):
    """Plain projected gradient, one rate for each document, where many rates are zero."""
    shares = np.array([0.95, 0.04, 0.01])
    tokens, chances = drawn(2, 150, 3, 0.15)
    rates, totals = fitted(spark, tokens, chances, shares)
    goal = (chances.T @ tokens)[0] / shares[0] * shares
    plain = np.ones(len(tokens))
    for _ in range(50_000):
        plain = np.maximum(0, plain - 0.2 / goal.sum() * chances @ ((chances.T @ (tokens * plain) - goal) / shares) * shares.min())
    assert rates.min() >= 0 and (plain == 0).any() and (rates == 0).any()
    assert np.abs(totals - goal).max() <= np.abs(chances.T @ (tokens * plain) - goal).max() + 2e-4 * goal.sum()


def corpus(spark, domains, count=300):
    tells = {"clean": ["calm", "clear", "plain"], "poor": ["zzz", "qqq", "xxx"], "toxic": ["vile", "foul", "rude"]}  # made up for the test
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(tells[domains[i % len(domains)]], k=30)), domains[i % len(domains)], 0) for i in range(count)]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, n_tokens int")


def test_a_domain_that_is_gone_is_not_chased(spark):
    """Learned from all documents, mixed after one domain was taken out."""
    everything = corpus(spark, ["clean", "poor", "clean", "toxic"])
    targets = {"clean": 0.8, "poor": 0.15, "toxic": 0.05}
    model = mixing.train(everything, everything.select("doc_id", "domain"), tuple(targets))
    left = everything.filter("domain <> 'poor'")
    with pytest.warns(UserWarning, match="too few documents to mix in the domains poor"):
        got = mixing.mixed(left, model, targets)
    assert got.columns == everything.columns
    times = {(row.doc_id, row.domain): row["count"] for row in got.groupBy("doc_id", "domain").count().collect()}
    assert max(times.values()) == 1
    assert sum(domain == "clean" for _, domain in times) == 150  # no clean document is lost
    toxic = sum(domain == "toxic" for _, domain in times)
    assert abs(toxic / len(times) - 0.05 / 0.85) < 0.04


def test_reachable_targets_do_not_warn(spark):
    documents = corpus(spark, ["clean", "toxic"])
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        got = mixing.mixture_rates(documents, documents.select("doc_id", "domain"), {"clean": 0.9, "toxic": 0.1})
    assert got.columns == ["doc_id", "n_tokens", "p_clean", "p_toxic", "rate", "copies"] and got.count() == 300


def test_nulls_and_empty_texts_stay_once(spark):
    documents = corpus(spark, ["clean", "toxic"])
    model = mixing.train(documents, documents.select("doc_id", "domain"), ("clean", "toxic"))
    odd = documents.limit(50).union(spark.createDataFrame([(900, None, None, None), (901, "", "", 1), (None, " \n", None, None)], documents.schema))
    got = mixing.mixed(odd, model, {"clean": 0.9, "toxic": 0.1}).filter("doc_id >= 900 OR doc_id IS NULL").collect()
    assert sorted(str(row.doc_id) for row in got) == ["900", "901", "None"]
    assert mixing.mixed(documents.limit(0), model, {"clean": 0.9, "toxic": 0.1}).collect() == []
