"""Tests for personal data (PII) detection. All names, addresses and numbers are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.llm.personal_data import (
    default_model,
    find_personal_data,
    pattern_entities,
)
from aerostrata.llm.queries import personal_data_scan
from aerostrata.llm.span_examples import generate_synthetic_examples
from aerostrata.llm.span_features import TokenBatch, passes_luhn
from aerostrata.llm.span_model import (
    Entity,
    SpanModel,
    select_best_segments,
    find_candidate_segments,
    segment_marginals,
)
from tests.llm.texts import collect_by_id, write_data_folder, documents, sha256

_TEXT_FRAGMENTS = [
    *"a_@.-+ (",
    "1",
    "00",
    "255",
    "256",
    "b.c",
    "4111",
    "1111",
    "4111111111111111",
    "🛫",
]


def reference_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        if kind == "card":
            doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
            return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def predict_entities(text):
    (entities,) = default_model().decode([text])
    return [(kind, text[start:end]) for kind, start, end in entities]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_entities(text) == reference_spans(text)


def test_patterns_handle_long_runs_of_digits_and_letters():
    text = f"{'7' * 200_000} {'x' * 200_000}@ {'0' * 9_000}1.2.3.4"
    assert [entity.kind for entity in pattern_entities(text)] == ["ip"]


def segmentations(scores, transitions, start=0, prev_kind=0):
    n_tokens, max_width, _ = scores.shape
    if start == n_tokens:
        yield 0, []
    for width in range(1, min(max_width, n_tokens - start) + 1):
        for kind in np.flatnonzero(np.isfinite(scores[start, width - 1])):
            segment_score = (
                scores[start, width - 1, kind] + transitions[prev_kind, kind]
            )
            for suffix_score, suffix_path in segmentations(
                scores, transitions, start + width, kind
            ):
                yield segment_score + suffix_score, [
                    (start, start + width, kind),
                    *suffix_path,
                ]


@given(
    st.lists(
        st.lists(st.sampled_from([*_TEXT_FRAGMENTS, *"É²\0\n/:[", "[at]"])).map("".join)
    )
)
def test_tokenization_matches_reference_regex(texts):
    reference_regex = re.compile(
        r"[^\W_]++(?:[._%+@:/-]{1,2}[^\W_]++)*+|\[at]|\[dot]|\S"
    )
    tokens = TokenBatch(texts)
    for i, text in enumerate(texts):
        token_slice = slice(tokens.bounds[i], tokens.bounds[i + 1] - 1)
        spans = (
            np.column_stack([tokens.starts, tokens.ends])[token_slice]
            - tokens.offsets[i]
        )
        assert spans.tolist() == [
            list(match.span()) for match in reference_regex.finditer(text)
        ]


def test_candidate_pruning_preserves_best_segmentation():
    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.normal(size=(6, 3, 3))
        transitions = rng.normal(size=(3, 3))
        # Non-entity segments span a single token, and the last token marks the end of the text.
        scores[:, 1:, 0] = scores[[5, 4, 3], [0, 1, 2], 1:] = -np.inf
        _, best_path = max(segmentations(scores, transitions))
        selected = select_best_segments(
            find_candidate_segments(scores, transitions), transitions
        )
        assert [segment[:3] for segment in selected] == [
            step for step in best_path if step[2]
        ]


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 2))
    transitions = rng.normal(size=(2, 2))
    scored_paths = list(segmentations(scores, transitions))
    normalizer = sum(np.exp(score) for score, _ in scored_paths)
    segment_probs = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for score, path in scored_paths:
        for (*_, prev_kind), (start, end, kind) in zip([(0,), *path], path):
            segment_probs[start, end - start - 1, kind] += np.exp(score) / normalizer
            transition_counts[prev_kind, kind] += np.exp(score) / normalizer
    for actual, expected in zip(
        segment_marginals(scores, transitions), (segment_probs, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_held_out_precision_and_recall_exceed_threshold():
    n_predicted = n_expected = true_positives = 0
    for text, entities in generate_synthetic_examples(400, seed=99):
        predicted = set(default_model().decode([text])[0])
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(entities)
        true_positives += len(predicted.intersection(entities))
    assert true_positives / n_predicted > 0.97 and true_positives / n_expected > 0.97


def test_model_detects_entities_missed_by_regexes_and_ignores_other_numbers():
    text = (
        "Ask Dr. Ada Nowhere, who lives at 12 Maple Street, or call (020) 555-0142. Her number"
        " 078-05-1120 was on file on 2021-03-04 at 10:45, in version 2.1.3, on page 12."
    )
    assert predict_entities(text) == [
        ("name", "Ada Nowhere"),
        ("address", "12 Maple Street"),
        ("phone", "(020) 555-0142"),
        ("ssn", "078-05-1120"),
    ]


def test_chunked_scoring_does_not_drop_or_truncate_entities():
    rng = random.Random(1)
    phones = [f"(020) 555-{n:04d}" for n in range(10_000)]
    text = "".join(f"{phone} {'and ' * rng.randint(1, 3)}" for phone in phones)
    assert predict_entities(text) == [("phone", phone) for phone in phones]


def test_repeated_punctuation_is_not_flagged_as_personal_data():
    for char in string.punctuation:
        run = char * 3
        text = f"some{run} words,{run} 10.1.2.3{run} and{run} more{run}"
        assert predict_entities(text) == [("ip", "10.1.2.3")]


def test_luhn_checksum_distinguishes_cards_from_accounts():
    for prefix in ("", "page 7 and "):
        for check_digit in string.digits:
            number = f"4539 1488 0343 646{check_digit}"
            kind = "card" if passes_luhn(number.replace(" ", "")) else "account"
            assert predict_entities(f"{prefix}the {number} of") == [(kind, number)]


def test_custom_model_detects_entities_without_digits_or_titles():
    examples = [
        (f"{prefix} greetings {name} and more", [Entity("name", 14, 14 + len(name))])
        for prefix in ("the", "and", "The")
        for name in ("Ada", "Ben Nobody", "Cy Noone", "Di")
    ]
    model = SpanModel.fit(
        [*examples, ("and the Old Town and the Bay and more", [])] * 10
    )
    filler = "and the Old Town and more " * 2_000
    text = f"{filler}greetings Eve Nowhere {filler}"
    assert [text[start:end] for _, start, end in model.decode([text])[0]] == [
        "Eve Nowhere"
    ]


def test_batch_decoding_matches_individual_decoding():
    texts = ["ask Dr.", "Ada Nowhere", "call (020)", "555-0142", "", "\0", " "]
    texts += [text for text, _ in generate_synthetic_examples(50, seed=7)]
    model = default_model()
    assert model.decode(texts) == [model.decode([text])[0] for text in texts]


@pytest.mark.parametrize("batch_chars", [1, 70])
def test_decoded_entities_are_independent_of_chunk_size(batch_chars):
    texts = [
        "\n ".join(text for text, _ in generate_synthetic_examples(20, seed))
        for seed in (3, 4)
    ]
    expected = default_model().decode(texts)
    assert all(expected) and default_model().decode(texts, batch_chars) == expected


def test_masking_replaces_all_spans_and_preserves_other_text(spark):
    texts = [
        "🛫 mail a.b@c.example.org, or call (020) 555-0142 now",
        "nothing here",
        None,
    ]
    rows_by_id = collect_by_id(find_personal_data(documents(spark, texts)))
    expected = ["🛫 mail <email>, or call <phone> now", "nothing here", ""]
    assert [rows_by_id[n].masked for n in range(3)] == expected


def test_query_matches_reference_regexes(spark, corpus, tmp_path):
    mixed_pii_text = "é +1 (555) 555-0100 x 10.0.0.1 y@z.example (020) 555-0142"
    mixed_pii_text += " x 4111 1111 1111 1111 x 1.1.1.1"
    texts = [mixed_pii_text] + [row["text"] for row in corpus]
    data_dir = write_data_folder(tmp_path, documents=documents(spark, texts))
    rows_by_id = collect_by_id(personal_data_scan(spark, data_dir))
    for doc_id, text in enumerate(texts):
        spans = [":".join(map(str, span)) for span in reference_spans(text or "")]
        counts = [
            ",".join(spans).count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(",".join(spans)))
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))
        assert re.search("[0-9@]", text or "") or not rows_by_id[doc_id].spans
    assert (
        rows_by_id[0].spans
        == "email:31:42,ip:22:30,ip:82:89,card:60:79,phone:2:19,phone:43:57"
    )
