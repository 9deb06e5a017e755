"""Credential detection with a trigram index, using only DataFrame operations.

Each rule's regex is compiled to a Boolean trigram query. Evaluating the query against the postings
yields a small set of candidate documents, and the regex runs only on those. A rule with no required
trigrams falls back to a full scan.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.bloom import bloom_filtered_join
from aerostrata.llm.frames import select_id_and_text, store
from aerostrata.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query

# Texts are indexed in chunks of this many bytes to bound the row size for long documents.
_CHUNK_SIZE = 4096
# Matches per prefix-sum block. Blocking keeps offsets cheap to compute for texts with many matches.
_BLOCK_SIZE = 64


class SecretRule(NamedTuple):
    """A rule that detects the leftmost non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. A match is dropped, without a retry, if its capture
    ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    SecretRule("pem", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{24,}=*"),
    SecretRule("url", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = (*GENERIC_RULES, *FORMAT_RULES),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``kind, start, end`` for every input row.

    Offsets are in code points, the end is exclusive, and spans are sorted by start and then by
    rule. ``postings`` is a precomputed :func:`build_trigram_postings` index of the same documents;
    by default only the trigrams used by the rules are indexed. Null and empty texts have no spans.
    Rows with a duplicate or null id are selected as candidates together, but each is verified
    against its own text.
    """
    texts = select_id_and_text(documents)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({trigram for query in queries for trigram in query.trigrams()})
    if postings is None:
        postings = build_trigram_postings(documents, trigrams)
    if trigrams:
        candidates = store(_candidates(postings, queries, trigrams))
        texts = bloom_filtered_join(texts, candidates, "doc_id", "left")

    rule_matches = []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            F.lit(True) if query == MATCH_ALL else F.col("possible")[rule_index]
        )
        rule_matches.append(
            F.when(is_candidate, _matches(rule, rule_index)).otherwise(F.array())
        )
    spans = F.transform(
        F.sort_array(F.concat(*rule_matches)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def build_trigram_postings(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct ``trigram, doc_id`` pairs of the lowercased texts.

    If ``trigrams`` is given, only those are indexed. Each trigram is stored as a 32-bit hash of its
    three bytes; a hash collision only adds a false-positive candidate.
    """
    encoded = select_id_and_text(documents).select(
        "doc_id", F.lower("text").cast("binary").alias("bytes")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    chunks = F.transform(
        starts, lambda start: F.substring("bytes", start, _CHUNK_SIZE + 2)
    )
    chunked = encoded.select("doc_id", F.explode(chunks).alias("bytes"))
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    )
    trigram = F.hash(F.substring("bytes", F.col("place"), 3)).alias("trigram")
    postings = chunked.withColumn("place", positions).select(trigram, "doc_id")
    if trigrams is not None:
        postings = postings.join(
            F.broadcast(_index_rule_trigrams(documents, trigrams)),
            "trigram",
            "left_semi",
        )
    return postings.distinct()


def _index_rule_trigrams(df: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build a ``number, trigram`` lookup table. It is small, as each rule has few trigrams."""
    indexed = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.lit(list(trigrams)).cast("array<binary>")).alias(
            "number", "bytes"
        )
    )
    return indexed.select("number", F.hash("bytes").alias("trigram"))


def _candidates(
    postings: DataFrame, queries: list[Query], trigrams: list[str]
) -> DataFrame:
    """Return ``doc_id`` and per-rule ``possible`` flags for documents with any flag set."""
    matched_postings = postings.join(
        F.broadcast(_index_rule_trigrams(postings, trigrams)), "trigram"
    )
    masks = [
        F.expr(
            f"bit_or(IF(number DIV 64 = {word}, shiftleft(1L, number % 64), 0L)) AS has_{word}"
        )
        for word in range((len(trigrams) + 63) // 64)
    ]

    def build_predicate(term: str | Query) -> Column:
        if isinstance(term, str):
            word, bit = divmod(trigrams.index(term), 64)
            return F.getbit(f"has_{word}", F.lit(bit)) == 1
        return reduce(and_ if term.needs_all else or_, map(build_predicate, term.terms))

    rule_flags = F.array(
        *(
            F.lit(False) if query == MATCH_ALL else build_predicate(query)
            for query in queries
        )
    )
    flagged = (
        matched_postings.groupBy("doc_id")
        .agg(*masks)
        .select("doc_id", rule_flags.alias("possible"))
    )
    return flagged.filter(F.array_contains("possible", True))


def _matches(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans in ``text``, using prefix sums of the match and gap lengths."""
    pattern = F.lit(rule.pattern)

    def build_spans(lengths: Column) -> Column:
        gaps = F.transform(F.split("text", pattern), F.length)
        steps = F.zip_with(
            lengths, F.slice(gaps, 1, F.size(lengths)), lambda length, gap: length + gap
        )
        spans = F.zip_with(
            lengths,
            _let(steps, _prefix_sums),
            lambda length, end: F.struct(
                (end - length).alias("start"),
                F.lit(rule_index).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        values = F.regexp_extract_all("text", pattern, rule.group)
        valid_spans = F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
        return F.when(F.size(lengths) > 0, F.array_compact(valid_spans)).otherwise(
            F.array()
        )

    return _let(
        F.transform(F.regexp_extract_all("text", pattern, 0), F.length), build_spans
    )


def _prefix_sums(steps: Column) -> Column:
    def sum_range(first: Column, last: Column, initial: Column) -> Column:
        return F.aggregate(
            F.sequence(first, last), initial, lambda acc, i: acc + steps[i]
        )

    def add_block(totals: Column, first: Column) -> Column:
        last = F.least(first + _BLOCK_SIZE, F.size(steps)) - 1
        return F.array_append(totals, sum_range(first, last, F.element_at(totals, -1)))

    block_starts = F.sequence(F.lit(0), F.size(steps) - 1, F.lit(_BLOCK_SIZE))
    return _let(
        F.aggregate(block_starts, F.array(F.lit(0).cast("long")), add_block),
        lambda block_offsets: F.transform(
            steps,
            lambda _, i: sum_range(
                i - i % _BLOCK_SIZE, i, block_offsets[(i / _BLOCK_SIZE).cast("int")]
            ),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]
