import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm import jobs, secret_scan
from martsmith.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.building import row_multiset, get_physical_plan
from tests.llm.texts import collect_ordered_by_id, make_documents_df

# All credentials in this module are synthetic test data.
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERQ==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 10,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 20,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Authorization: Bearer " + "X" * 16,
    "url_password": "https://ann:madeup@host.example",
}

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def reference_scan(text: str | None) -> str:
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(findings))


def matches_prefilter(term: TrigramQuery | str, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_prefilter(subterm, text) for subterm in term.terms
    )


def test_job_matches_full_scan_without_python_udfs(spark, sample_documents, tmp_path):
    rng = random.Random(1)
    fragments = ["token", "PassWD", "Api_Key", "apikey", "ſecret", "=", ": ", '"', " "]
    fragments += ["AKIA", "ABCD1234", "0123abcdef", "😀İ"]
    texts = [None, "", "token=token: abcdefg", "😀 secret=abcdef " * 5_000]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    texts += [doc["text"] for doc in sample_documents.values()]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = jobs.secret_findings(spark, str(tmp_path))
    for row, text in zip(sorted(findings_df.collect()), texts, strict=True):
        spans = reference_scan(text)
        counts = (spans.count(f"{kind}:") for kind, *_ in REFERENCE_RULES)
        assert row[1:6] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))


def test_detects_known_secret_formats(spark):
    findings_df = secret_scan.find_secrets(
        make_documents_df(
            spark, [f"See {secret} here" for secret in SAMPLE_SECRETS.values()]
        )
    )
    assert collect_ordered_by_id(findings_df, "secrets.kind") == [
        [kind] for kind in SAMPLE_SECRETS
    ]


def test_only_rules_without_required_trigrams_need_full_scan(spark):
    queries = {
        rule.kind: build_trigram_query(rule.pattern) for rule in secret_scan.RULES
    }
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    docs_df = make_documents_df(
        spark, ["pass the sword", "TOKEN", "kia aki", "tok ken"]
    )
    candidates_df = secret_scan.candidates(
        docs_df, {0: queries["assign"], 1: queries["access"]}
    )
    assert row_multiset(candidates_df, "key.id", "string(finding)") == row_multiset(
        [(1, "[0]"), (2, "[1]")]
    )


@pytest.mark.parametrize(
    "pattern",
    ["abc|x", "(abc)?", "[^a]bc", r"\p{L}abc", "[a[b]]cde", "[a&&b]cde", "(?iu)ssh"],
)
def test_unselective_or_unsupported_pattern_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-z]", "é", ".", r"\d"]),
    lambda subpatterns: st.lists(subpatterns, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, subpatterns, subpatterns)
    | st.builds(
        "({}){}".format,
        subpatterns,
        st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4}"]),
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, database=None)
@given(pattern=PATTERNS, data=st.data())
def test_trigram_prefilter_has_no_false_negatives(pattern, data):
    assert matches_prefilter(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé1")),
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    texts = [
        f"\ufeff😀 token = '{'a1' * 20}' and AKIA{'Z' * 16}\ufeff.",
        "0" * 24,
        "secret: short",
        None,
    ]
    redacted_df = secret_scan.redact_secrets(
        make_documents_df(spark, texts).selectExpr("*", "-1L AS n_chars"),
        placeholder="#",
    )
    expected = [
        (0, "\ufeff😀 token = '#' and #\ufeff.", 22),
        (1, "#", 1),
        (2, "secret: short", -1),
        (3, None, -1),
    ]
    assert row_multiset(redacted_df) == row_multiset(expected)
