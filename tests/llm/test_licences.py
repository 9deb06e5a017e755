"""Tests for the suffix automaton and the licence scan."""

import re
from itertools import product
from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st

from aerostrata.llm.licences import scan_licences
from aerostrata.llm.queries import licence_scan
from aerostrata.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    collect_by_id,
    write_data_folder,
    documents,
    replace_words,
    random_text,
)

_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_TEMPLATES = st.lists(st.text("abc", max_size=9), max_size=4)


@given(_TEMPLATES, st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_matching_suffix_lengths(templates, text):
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in t for t in [*templates, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    statistics = SuffixAutomaton(templates).matching_statistics(text)
    assert [length for length, _ in statistics] == expected


@given(_TEMPLATES, st.text("abcd", max_size=20), st.integers(1, 3))
def test_returns_all_maximal_matches(templates, text, min_length):
    expected = [
        (template_id, start, template_start, length)
        for template_id, template in enumerate(templates)
        for start, template_start in product(range(len(text)), range(len(template)))
        if not (
            start and template_start and text[start - 1] == template[template_start - 1]
        )
        if (length := len(commonprefix([text[start:], template[template_start:]])))
        >= min_length
    ]
    assert (
        sorted(SuffixAutomaton(templates).maximal_matches(text, min_length)) == expected
    )


def test_key_phrases_match_brute_force(spark, corpus, tmp_path):
    texts = [row["text"] for row in corpus] + [
        "CC_BY cc cc-by; ccby cc é by",
        "the GNU Lesser General\nPublic LICENSE. All rights all rights reserved",
        "ends with cc",
        "by itself, general public licenses",
    ]
    rows_by_id = collect_by_id(
        licence_scan(
            spark, write_data_folder(tmp_path, documents=documents(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[0-9a-z\x80-\U0010FFFF]+", (text or "").encode().lower().decode()
        )
        matches = [
            (pos, label)
            for phrase, label in _PHRASES.items()
            for pos in range(len(words))
            if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert rows_by_id[doc_id][1:6] == (
            len(words),
            len(matches),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(rows_by_id[doc_id].labels.split(","))
        assert 0 <= rows_by_id[doc_id].score <= 1


def test_matches_are_chained_across_edits_only_in_template_order(spark):
    template = " ".join(f"term{n}" for n in range(40))
    chunks = [" ".join(template.split()[pos : pos + 10]) for pos in range(0, 40, 10)]
    texts = [
        f"two words {replace_words(template, [9, 19, 29])} after",
        " Copyright 2024 Someone ".join(chunks),
        " ".join(reversed(chunks)),
        f" {random_text(1, 30)} ".join(chunks),
        f"{template} {template}",
    ]
    rows_by_id = collect_by_id(
        scan_licences(documents(spark, texts), templates=[("own", template)])
    )
    assert [list(map(tuple, rows_by_id[n].notices)) for n in range(5)] == [
        [(2, 42, "own", 37 / 40)],
        [(0, 49, "own", 1.0)],
        [],
        [],
        [(0, 40, "own", 1.0), (40, 80, "own", 1.0)],
    ]


def test_distinguishes_similar_licences(spark, tmp_path):
    labels_by_text = {
        "Released under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Tool is free software; you can redistribute it and/or modify it under the terms of the"
        " GNU Lesser General Public License as published by"
        " the Free Software Foundation": "gpl,lgpl",
        "a license to fly, version 2.0, is free": "",
    }
    rows_by_id = collect_by_id(
        licence_scan(
            spark,
            write_data_folder(tmp_path, documents=documents(spark, labels_by_text)),
        )
    )
    assert [rows_by_id[n].labels for n in range(5)] == list(labels_by_text.values())
