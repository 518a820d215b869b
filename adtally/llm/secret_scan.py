"""Secret scanning backed by a trigram index.

Each rule's regex is converted to a Boolean trigram query. Intersecting the posting lists yields a
small set of candidate texts, and the regex runs only on those. A rule with no required trigrams
falls back to a full scan.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_set,
    explode,
    lit,
    map_from_arrays,
)

from adtally.llm import trigrams
from adtally.llm.batches import values
from adtally.llm.columns import text_or_empty
from adtally.operators.joins import lookup_join
from adtally.session import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one `kind` of secret. Capture `group` must be at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches that meet `min_length`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{31,}"),
)
# The base rules plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and the `spans` (`kind`, `start`, `end`) of the secrets in each full text.

    Span offsets are in code points and end-exclusive. Spans are sorted by start, then by rule
    order, and spans from different rules may overlap. `index` may be a stored result of
    `trigrams.build_index` for `docs`; otherwise an index is built for just these rules.

    A null text is treated as empty and has no spans. The output has one row per input row,
    including duplicates.
    """
    rules = tuple(rules)
    queries = {
        rule_id: trigrams.regex_to_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query
        for rule_id, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    unindexed_ids = [rule_id for rule_id in queries if rule_id not in indexed_queries]

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def verify_candidates(texts: pa.Array, candidate_rule_ids: pa.Array) -> pa.Array:
        spans = [
            _find_secret_spans(
                text.decode(errors="replace"), rules, unindexed_ids + (rule_ids or [])
            )
            for text, rule_ids in zip(values(texts), candidate_rule_ids.to_pylist())
        ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(spans, pa.list_(span_type))

    texts = docs.select(
        "doc_id", trigrams.text_id(), text_or_empty().cast("binary").alias("text")
    )
    if not indexed_queries:
        with_candidates = texts.withColumn("rules", lit(None).cast("array<int>"))
    else:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in indexed_queries.values())
            )
            index = trigrams.build_index(docs, query_trigrams)
        with_candidates = lookup_join(
            texts, _find_candidates(index, indexed_queries), ["text_id"]
        )
    return with_candidates.select(
        "doc_id", verify_candidates("text", "rules").alias("spans")
    )


def _find_candidates(index: DataFrame, queries: dict[int, trigrams.Query]) -> DataFrame:
    """Return each `text_id` that satisfies a query, with its candidate rule ids in `rules`."""
    text_ids = array(*map(trigrams.matching, queries.values()))
    text_ids_by_rule = map_from_arrays(lit([*queries]), text_ids)
    return materialize(
        index.select(explode(text_ids_by_rule).alias("rule", "text_ids"))
        .select("rule", explode("text_ids").alias("text_id"))
        .groupBy("text_id")
        .agg(collect_set("rule").alias("rules"))
    )


def _find_secret_spans(
    text: str, rules: Sequence[SecretRule], rule_ids: list[int]
) -> list[tuple[str, int, int]]:
    matches = [
        (start, rule_id, end)
        for rule_id in rule_ids
        for start, end in rules[rule_id].spans(text)
    ]
    return [
        (rules[rule_id].kind, start, end) for start, rule_id, end in sorted(matches)
    ]
