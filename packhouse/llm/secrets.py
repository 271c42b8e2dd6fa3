"""Credential detection and redaction. A trigram index selects the candidate texts for each rule."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.llm.staging import materialize
from packhouse.llm.trigrams import MATCH_ALL, build_index, regex_to_query, text_key
from packhouse.operators.joins import lookup_small


@dataclass(frozen=True)
class Rule:
    """Detection rule: leftmost non-overlapping ``pattern`` matches whose ``group`` is at least ``least_chars`` long."""

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1


# Credential formats. For a run of one character class, a minimum length in the regex is equivalent to filtering out
# short matches afterwards.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least_chars=16),
    Rule("hex", r"[0-9a-f][0-9a-f]{31,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("forge_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,})"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +[\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{4,128}@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def _match_rules(
    text: str, rules: Sequence[Rule], rule_ids: Sequence[int]
) -> list[Span]:
    matches = sorted(
        (match.start(), rule_id, match.end())
        for rule_id in rule_ids
        for match in re.finditer(rules[rule_id].pattern, text, re.ASCII)
        if len(match[rules[rule_id].group] or "") >= rules[rule_id].least_chars
    )
    return [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]


def _with_candidate_rules(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, with its text and the ids of the rules that pass the trigram filter."""
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    unindexed = F.array(
        *(F.lit(i) for i in range(len(rules)) if i not in queries)
    ).cast("array<int>")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("text").cast("string"),
        text_key().alias("key"),
    )
    if not queries:
        return rows.withColumn("rules", unindexed)

    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    hits = (
        F.struct(F.lit(i).alias("rule"), query.matches().alias("keys"))
        for i, query in queries.items()
    )
    candidates = index.select(F.inline(F.array(*hits))).select(
        "rule", F.explode("keys").alias("key")
    )
    rules_by_key = materialize(
        candidates.groupBy("key").agg(F.collect_set("rule").alias("rules"))
    )
    return lookup_small(rows, rules_by_key, "key").withColumn(
        "rules", F.coalesce(F.concat("rules", unindexed), unindexed)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``spans``: each match's kind, start and exclusive end (in code points), sorted by start and then by rule.

    The result is equivalent to running every rule on every full text. Rules with no required trigrams, such as a run
    of hex digits, do scan every text. Pass an ``index`` from ``build_index`` to reuse it for new rules; otherwise an
    index of only the required trigrams is built.

    Returns one row per input row, regardless of ids or duplicates. Null or empty text has no spans, and empty input
    gives empty output. Other columns are preserved, but an existing ``spans`` column is replaced.
    """

    def find_spans(texts: pa.Array, rule_ids: pa.Array) -> pa.Array:
        matches = [
            _match_rules(text.as_py() or "", rules, ids)
            for text, ids in zip(texts, rule_ids.to_pylist())
        ]
        return pa.array(matches, _SPANS_TYPE)

    spans = F.arrow_udf(
        find_spans, "array<struct<kind: string, start: long, end: long>>"
    )("text", "rules")
    return _with_candidate_rules(docs.drop("spans"), rules, index).select(
        "row.*", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    marker: str = "[REDACTED]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace ``find_secrets`` matches with ``marker``, merging overlaps. Other data, including nulls, is unchanged."""

    def redact(text: str | None, rule_ids: list[int]) -> str | None:
        segments, cursor = [], 0
        for _, start, end in _match_rules(text or "", rules, rule_ids):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.join([*segments, text[cursor:]]) if segments else None

    def redact_batch(texts: pa.Array, rule_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                redact(text.as_py(), ids)
                for text, ids in zip(texts, rule_ids.to_pylist())
            ],
            pa.string(),
        )

    redacted_text = F.coalesce(
        F.arrow_udf(redact_batch, "string")("text", "rules"), "text"
    )
    redacted_row = F.col("row").withField("text", redacted_text).alias("row")
    return (
        _with_candidate_rules(docs, rules, index).select(redacted_row).select("row.*")
    )
