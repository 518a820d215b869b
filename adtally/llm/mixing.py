"""Mixing a corpus to target weights by soft membership, in built-in functions only.

A document rarely belongs to just one domain. A naive Bayes classifier, fitted on a labelled table,
gives it a posterior for each, and its tokens count towards every domain by that share. Projected
gradient descent then fits a nonnegative sampling rate for every document, so that the expected
tokens of each domain meet its target.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode_outer,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
)

from adtally.llm.columns import (
    hash_to_unit_interval,
    let,
    row_key,
    text_or_empty,
    sample_per_group,
    array_sum,
    row_struct,
    split_words,
)
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import top_rows
from adtally.operators.totals import sum_if
from adtally.session import materialize

# Rates are written back after this many steps, so that their expression stays short.
_STEPS_PER_TABLE = 8
_SMOOTHING = 0.5


@dataclass(frozen=True)
class Classifier:
    """The `domains`, and for each `word` of a bounded vocabulary its log-likelihood `weights`."""

    domains: list[str]
    vocabulary: DataFrame


@dataclass(frozen=True)
class Mix:
    """The wanted mixture.

    `weights` are relative; `tokens` is the size of the whole mix, by default that of the corpus.
    Documents are repeated as often as the targets call for, unless a `max_rate` is given, under
    which a scarce domain may miss its target. The fit ends when a step changes no domain's tokens
    by more than `tolerance` of the whole, or after `max_steps`.
    """

    weights: Mapping[str, float]
    tokens: int | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0


def fit_classifier(
    docs: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    rows_per_domain: int = 1000,
    vocabulary_size: int = 8192,
) -> Classifier:
    """Fit naive Bayes on the distinct words of documents, by the labels (`doc_id`, `domain`).

    At most `rows_per_domain` documents of each of `domains` are used, chosen by hash. Labels that
    are null, of another domain or of no document are ignored, and so is a domain without words.
    """
    ids = docs.select("doc_id").distinct()
    usable = labelled.select("doc_id", "domain").filter(
        col("domain").isin(list(domains))
    )
    draw = xxhash64("doc_id")
    drawn = sample_per_group(
        usable.distinct().join(ids, "doc_id"), "domain", draw, 2 * rows_per_domain
    )
    chosen = broadcast(top_rows(drawn, ["domain"], [draw, "doc_id"], rows_per_domain))
    counts = materialize(
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .groupBy("doc_id", "domain")
        .agg(F.max("text").alias("text"))
        .select(
            "domain", explode(array_distinct(split_words(col("text")))).alias("word")
        )
        .groupBy("domain", "word")
        .count()
    )
    present = sorted(row.domain for row in counts.select("domain").distinct().collect())
    by_domain = [sum_if(col("domain") == name, "count") for name in present]
    frequent = materialize(
        counts.groupBy("word")
        .agg(
            array(*by_domain).cast("array<long>").alias("counts"),
            F.sum("count").alias("all"),
        )
        .orderBy(desc("all"), "word")
        .limit(vocabulary_size)
    )
    smoothed = [col("counts")[index] + _SMOOTHING for index in range(len(present))]
    weights = [
        log(count / size)
        for count, size in zip(smoothed, _collect_sums(frequent, smoothed))
    ]
    weighted = frequent.select(
        "word", array(*weights).cast("array<double>").alias("weights")
    )
    return Classifier(present, weighted)


def sampling_rates(docs: DataFrame, classifier: Classifier, mix: Mix) -> DataFrame:
    """`doc_id`, `n_tokens` (words), `posteriors` by domain, the fitted `rate`, and drawn `copies`.

    `copies` is the rate rounded up or down by a hash of the document, so a rerun draws the same.
    The weights are shared out among the domains that the classifier knows. Targets that cannot be
    met are approached by least squares. If no domain with a weight has tokens, every rate is 1.

    A text without known words, as a null or empty one, has equal posteriors. Every input row gives
    one row; repeated rows all count and get the same result. No rows give no rows.
    """
    rated = _compute_rates_and_copies(docs, classifier, mix)
    domains = lit(classifier.domains).cast("array<string>")
    return lookup_join(
        docs.select("doc_id", row_key().alias("key")), rated, ["key"]
    ).select(
        "doc_id",
        "n_tokens",
        map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        "copies",
    )


def resample(docs: DataFrame, classifier: Classifier, mix: Mix) -> DataFrame:
    """The mixture: every row of `docs` as many times as `sampling_rates` draws it."""
    drawn = _compute_rates_and_copies(docs, classifier, mix).select("key", "copies")
    marked = lookup_join(
        docs.select(row_struct(), row_key().alias("key")), drawn, ["key"]
    )
    return marked.select(inline(array_repeat("row", col("copies").cast("int"))))


def fit_rates(members: DataFrame, weights: Sequence[float], mix: Mix) -> DataFrame:
    """Add the fitted `rate` to rows with `mass` tokens and an array of `posteriors`.

    The loss is the sum of squared misses, each over its domain's tokens in the corpus. Measured
    per token, its gradient changes no faster than the rates do, so a whole step never overshoots.
    Each step is one aggregation that returns a number per domain.
    """
    shares = [col("posteriors")[index] for index in range(len(weights))]
    supply = _collect_sums(members, [col("mass") * share for share in shares])
    weights = [weight if tokens > 0 else 0.0 for weight, tokens in zip(weights, supply)]
    if not any(weights):
        return members.withColumn("rate", lit(1.0))

    size = sum(supply) if mix.tokens is None else mix.tokens
    targets = [size * weight / sum(weights) for weight in weights]
    start = min(size / sum(supply), mix.max_rate)
    rate, reached = lit(start), [start * tokens for tokens in supply]
    for step in range(1, mix.max_steps + 1):
        gradient = sum(
            share * ((got - target) / tokens)
            for share, got, target, tokens in zip(shares, reached, targets, supply)
            if tokens > 0
        )
        rate = least(greatest(rate - gradient, lit(0.0)), lit(mix.max_rate))
        if step % _STEPS_PER_TABLE == 0:
            members = materialize(members.withColumn("rate", rate))
            rate = col("rate")
        drawn = members.select("posteriors", (col("mass") * rate).alias("drawn"))
        before, reached = reached, _collect_sums(
            drawn, [col("drawn") * share for share in shares]
        )
        if (
            max(abs(new - old) for new, old in zip(reached, before))
            <= mix.tolerance * size
        ):
            break
    return members.withColumn("rate", rate)


def _compute_rates_and_copies(
    docs: DataFrame, classifier: Classifier, mix: Mix
) -> DataFrame:
    if not all(0 <= weight < math.inf for weight in mix.weights.values()):
        raise ValueError("weights must be finite and not negative")
    weights = [mix.weights.get(domain, 0.0) for domain in classifier.domains]
    rated = fit_rates(materialize(_classify_documents(docs, classifier)), weights, mix)
    rounds_up = hash_to_unit_interval(xxhash64(lit(mix.seed), "key")) < col("rate") % 1
    return rated.withColumn("copies", floor("rate") + rounds_up.cast("long"))


def _classify_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """One row per distinct document. Its words are summed before the shuffle."""
    split = docs.select(
        row_key().alias("key"), split_words(text_or_empty()).alias("words")
    )
    words = split.withColumn("n_tokens", F.size("words").cast("long")).select(
        "key",
        "n_tokens",
        posexplode_outer(array_distinct("words")).alias("place", "word"),
    )
    means = [avg(col("weights")[index]) for index in range(len(classifier.domains))]
    scored = (
        words.join(broadcast(classifier.vocabulary), "word", "left")
        .groupBy("key", "n_tokens")
        .agg(
            count_if(zeroifnull("place") == 0).alias("rows"),
            F.count("weights").alias("known"),
            array(*means).cast("array<double>").alias("means"),
        )
    )
    # Words are not independent. Evidence that grows with their root keeps the posteriors soft.
    evidence = sqrt(col("known") / col("rows"))
    logits = transform("means", lambda mean: coalesce(mean, lit(0.0)) * evidence)
    return scored.select(
        "key",
        "n_tokens",
        (col("rows") * col("n_tokens")).alias("mass"),
        let(logits, _softmax).alias("posteriors"),
    )


def _softmax(logits: Column) -> Column:
    odds = transform(logits, lambda logit: exp(logit - array_max(logits)))
    return let(
        odds,
        lambda bound: transform(bound, lambda each: each / array_sum(bound, "double")),
    )


def _collect_sums(rows: DataFrame, terms: Sequence[Column]) -> list[float]:
    return (
        [value or 0.0 for value in rows.agg(*map(F.sum, terms)).first()]
        if terms
        else []
    )
