"""Personal data (PII) detection and masking with regexes, plus a span model for what they miss."""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerostrata.llm.frames import select_id_and_text, map_chunks
from aerostrata.llm.span_examples import generate_synthetic_examples
from aerostrata.llm.span_features import is_ip_address, passes_luhn
from aerostrata.llm.span_model import Entity, SpanModel


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


# A regex and a match validator for each entity kind. The email and IP regexes consume a whole run
# of characters even when it is not a valid match, which finds the same spans in linear time.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda candidate: "@" in candidate,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), is_ip_address),
    "card": (
        re.compile(r"[0-9](?:[\x20-]?[0-9]++)+"),
        lambda candidate: 13 <= len(digits := _extract_digits(candidate)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Pre-filter: every valid match contains at least one of these characters.
_DIGIT_OR_AT = re.compile("[0-9@]")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@cache
def default_model(n_examples: int = 2_000) -> SpanModel:
    """Train a span model on synthetic examples.

    It detects the regex entity kinds in other formats, as well as ``account`` numbers, ``ssn``,
    street ``address`` and a ``name`` after a title.
    """
    return SpanModel.fit(generate_synthetic_examples(n_examples))


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Return ``doc_id, pattern_spans, model_spans, masked`` for every input row.

    Spans are ``kind, start, end`` in code points, with ``end`` exclusive. ``pattern_spans`` holds
    the leftmost non-overlapping email addresses, IPv4 addresses, Luhn-valid card numbers and
    international phone numbers, ordered by kind and then start. ``model_spans`` holds the spans
    that ``model`` detects in the full text and the patterns do not fully cover, ordered by start.
    In ``masked`` each span is replaced by a placeholder for its kind, such as ``<email>``.

    Null and empty texts have no spans and an empty ``masked`` string. Rows are processed
    independently, so null ids and duplicate rows need no special handling.
    """
    model = model or default_model()

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].to_pylist()
        pattern_spans = list(map(pattern_entities, texts))
        model_spans = list(
            map(
                _drop_covered_entities,
                model.decode(texts),
                pattern_spans,
                map(len, texts),
            )
        )
        masked = [
            _mask_entities(text, matched + predicted)
            for text, matched, predicted in zip(texts, pattern_spans, model_spans)
        ]
        return {
            "pattern_spans": pattern_spans,
            "model_spans": model_spans,
            "masked": masked,
        }

    schema = f"doc_id long, pattern_spans {_SPANS_TYPE}, model_spans {_SPANS_TYPE}, masked string"
    return map_chunks(select_id_and_text(documents), scan_chunk, schema)


def pattern_entities(text: str) -> list[Entity]:
    """Return the regex matches that pass validation, ordered by kind and then start."""
    if not _DIGIT_OR_AT.search(text):
        return []
    return [
        Entity(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _drop_covered_entities(
    entities: Sequence[Entity], known: Sequence[Entity], size: int
) -> list[Entity]:
    covered = np.zeros(size, bool)
    for entity in known:
        covered[entity.start : entity.end] = True
    return [
        entity for entity in entities if not covered[entity.start : entity.end].all()
    ]


def _mask_entities(text: str, entities: Sequence[Entity]) -> str:
    parts, offset = [], 0
    for entity in sorted(entities, key=lambda entity: (entity.start, -entity.end)):
        if entity.end > offset:
            parts += [text[offset : entity.start], f"<{entity.kind}>"]
            offset = entity.end
    return "".join([*parts, text[offset:]])
