"""Tests for the trigram index and the secret scan. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.llm.queries import secret_scan
from aerostrata.llm.secrets import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    build_trigram_postings,
)
from aerostrata.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from aerostrata.session import session_settings
from tests.comparison import assert_rows
from tests.llm.texts import collect_by_id, write_data_folder, documents, sha256

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_TEXT_FRAGMENTS = [
    *" :=\"'é🛫",
    "Token",
    "API_KEY",
    "apikey",
    "passwd",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
]
_PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é", "[a-c]", "(?=a)"]
    ),
    lambda children: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}", "(?:{}|{})", "({})?{}", "({})+{}", "({}){{2,4}}{}"]
        ),
        children,
        children,
    ),
    max_leaves=6,
)


def satisfies(text, term):
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def reference_spans(text):
    matches = [
        (m, "assign")
        for m in re.finditer(_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [(m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    matches.sort(key=lambda item: item[0].start())
    return [f"{kind}:{match.start()}:{match.end()}" for match, kind in matches]


def test_builds_expected_trigram_queries_for_example_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(True, ("aki", "kia"))
    or_query = build_trigram_query("(?i)key[12]|token.*")
    assert [satisfies(text, or_query) for text in ("KEY2", "key3", "tok", "token")] == [
        1,
        0,
        0,
        1,
    ]
    rules = GENERIC_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|x", "(abc)*", r"\p{L}abc", "[a[b]]cde", r"\Qabc\E"]
)
def test_short_optional_and_java_only_patterns_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@settings(max_examples=500, deadline=None)
@given(
    _PATTERNS,
    st.lists(st.sampled_from([*"aBbcé", "abc", "cab"]), max_size=12).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        satisfies(match[0], build_trigram_query(pattern))
        for match in re.finditer(pattern, text)
    )


def test_secret_scan_matches_reference_regexes(spark, corpus, tmp_path):
    rng = random.Random(3)
    texts = [row["text"] for row in corpus]
    texts += ["".join(rng.choices(_TEXT_FRAGMENTS, k=300)) for _ in range(100)]
    texts += ["token: token: abcdefg", "toKen=abcdefg", f"é {'ab12' * 6} " * 5_000]
    texts += [f"{'x' * offset}secret=abcdef" for offset in range(4_088, 4_098)]
    rows_by_id = collect_by_id(
        secret_scan(
            spark, write_data_folder(tmp_path, documents=documents(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text or "")
        counts = [",".join(spans).count(kind) for kind in ("assign", "access", "hex")]
        assert rows_by_id[doc_id][1:] == (
            *counts,
            sha256(",".join(spans)),
            ",".join(spans),
        )


def test_detects_known_credential_formats(spark):
    examples = {
        "pem": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "google": "AIza" + "X" * 35,
        "stripe": "sk_live_" + "X" * 16,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Bearer " + "X" * 24,
        "url": "://user:made-up@",
    }
    rows_by_id = collect_by_id(
        find_secrets(documents(spark, [f"🛫 {text} end" for text in examples.values()]))
    )
    for doc_id, (kind, text) in enumerate(examples.items()):
        assert rows_by_id[doc_id].spans == [(kind, 2, 2 + len(text))]


def test_prebuilt_index_selects_candidate_documents_for_custom_rules(spark):
    rules = [SecretRule("ticket", "TKT-[0-9]+"), SecretRule("pin", "[0-9]{4}")]
    postings_df = build_trigram_postings(documents(spark, ["a TKT-1", "nothing"]))
    secrets_df = find_secrets(
        documents(spark, ["a TKT-1", "TKT-2345"]), rules, postings_df
    )
    spans_df = secrets_df.selectExpr("doc_id", "inline(spans)")
    assert_rows(spans_df, [(0, "ticket", 2, 7), (1, "pin", 4, 8)])


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_rows_with_null_or_duplicate_ids_are_verified_independently(
    spark, broadcast_bytes
):
    docs_df = documents(spark, ["token=abcdef", "clean"] * 2, ids=[None, None, 1, 1])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        counts_df = find_secrets(docs_df).selectExpr("doc_id", "size(spans)")
    assert_rows(counts_df, [(None, 1), (None, 0), (1, 1), (1, 0)])
