"""Detect and redact credentials using a trigram inverted index. Uses only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The query is evaluated by intersecting and unioning
posting lists, and the regex runs only on the resulting candidate documents. A rule with no required trigrams runs
on every document. Building the index scans each text once, regardless of the number of rules.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.corpus import document_key, sanitize_text, unique_column_name
from martsmith.llm.spans import let, prefix_scan, join_findings, with_spans_replaced
from martsmith.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule defined by a Java regex.

    The pattern must not match the empty string. Capture group ``group`` holds the secret and must end the match.
    Matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` characters are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to sensitive variable names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)\bauthorization:\x20*bearer\x20+([\w.~+/=-]+)",
        group=1,
        min_length=16,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, output_col: str = "secrets"
) -> DataFrame:
    """Add ``output_col``, an array of matches: ``start``, ``rule`` index, ``kind``, ``secret_start`` and ``end``.

    Offsets are in code points and ends are exclusive. Matches are sorted by start and then by rule; matches from
    different rules may overlap. Null or empty texts have no matches. Each row is scanned independently, even if its
    id is null or duplicated.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexed_queries = {
        rule_index: query
        for rule_index, query in enumerate(queries)
        if query != MATCH_ALL
    }
    if indexed_queries:
        docs = join_findings(docs, candidates(docs, indexed_queries), output_col)

    def apply_rules(text: Column) -> Column:
        rule_matches = []
        for i, rule in enumerate(rules):
            matches = _find_matches(text, rule, i)
            rule_matches.append(
                F.when(F.array_contains(output_col, i), matches)
                if i in indexed_queries
                else matches
            )
        return F.sort_array(F.flatten(F.array_compact(F.array(*rule_matches))))

    return docs.withColumn(output_col, let(sanitize_text(), apply_rules))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping or adjacent secrets into one replacement.

    All rows and columns are preserved, as is the name a secret is assigned to. Texts without secrets, including
    nulls, are unchanged. For redacted rows, ``n_chars`` is recomputed if present.
    """
    spans_col = unique_column_name(docs, "secrets")
    spans = F.transform(
        spans_col,
        lambda m: F.struct(m["secret_start"].alias("start"), m["end"].alias("end")),
    )
    annotated = find_secrets(docs, rules, spans_col).withColumn(spans_col, spans)
    return with_spans_replaced(annotated, spans_col, placeholder).drop(spans_col)


def build_trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Build an inverted index of (``trigram``, document ``key``) rows for the given lowercase ASCII trigrams."""
    # Slicing binary takes constant time, whereas a string would be rescanned from the start for every position.
    lowercased = docs.select(
        document_key().alias("key"),
        F.lower(sanitize_text()).cast("binary").alias("bytes"),
    )
    positions = lowercased.selectExpr(
        "key",
        "bytes",
        "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS position",
    )
    postings = positions.selectExpr(
        "string(substring(bytes, position, 3)) AS trigram", "key"
    )
    return postings.where(F.col("trigram").isin(list(trigrams)))


def candidates(docs: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return the ``key`` of each document that matches a query, with the matching rule indices in ``finding``.

    All queries share one aggregation, which reduces each document's postings to a bitset on the map side.
    """
    trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams}
    )
    trigram_id = (F.array_position(F.lit(trigrams), F.col("trigram")) - 1).cast("int")
    postings = build_trigram_index(docs, trigrams).select(
        "key", trigram_id.alias("number")
    )
    bitset_aggs = (
        F.expr(
            f"bit_or(if(number DIV 64 = {word}, shiftleft(1L, number % 64), 0)) AS bits_{word}"
        )
        for word in range((len(trigrams) + 63) // 64)
    )

    def to_predicate(term: str | TrigramQuery) -> Column:
        if isinstance(term, TrigramQuery):
            return reduce(
                operator.and_ if term.needs_all else operator.or_,
                map(to_predicate, term.terms),
            )
        word, bit = divmod(trigrams.index(term), 64)
        return F.getbit(f"bits_{word}", F.lit(bit)) == 1

    matched = F.array_compact(
        F.array(*(F.when(to_predicate(query), rule) for rule, query in queries.items()))
    )
    return (
        postings.groupBy("key")
        .agg(*bitset_aggs)
        .select("key", matched.alias("finding"))
        .where("size(finding) > 0")
    )


def _find_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the match spans for one rule.

    Spark's regex extraction doesn't return offsets, so they are computed as a cumulative sum of gap and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        secrets = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        records = F.arrays_zip(
            matches.alias("match"), secrets.alias("secret"), ends.alias("end")
        )
        valid_records = F.filter(
            records, lambda record: F.length(record["secret"]) >= rule.min_length
        )
        return F.when(F.size(matches) > 0, F.transform(valid_records, to_span))

    def to_span(record: Column) -> Column:
        return F.struct(
            (record["end"] - F.length(record["match"])).alias("start"),
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            (record["end"] - F.length(record["secret"])).alias("secret_start"),
            record["end"].alias("end"),
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)
