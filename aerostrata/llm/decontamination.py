"""Detect benchmark passages in training text with spaced seeds, using only DataFrame operations.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, 2002), so it tolerates substitutions that would break a plain n-gram match. Seed hits
are only candidates: each is verified against the surrounding words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.bloom import apply_bloom_filter, bloom_filtered_join
from aerostrata.llm.frames import store, normalized_text
from aerostrata.operators.joins import lookup_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Texts are processed in chunks of this many words to bound the row size for long documents.
_CHUNK_WORDS = 256


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Words are lowercased runs of letters and digits. Positions past the end of a text count as
    mismatches. A benchmark item too short to meet the threshold matches only where it appears in
    full, and must be at least as long as one of the ``masks``.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1110111", "111010011")

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(
                    f"The masks miss an overlap whose words {mismatches} differ"
                )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return every overlapping alignment between a document and a benchmark item.

    ``benchmark`` has the columns ``item_id, text``. The output columns are ``doc_id, text_key,
    item_id, start, end, item_start, item_words``: document words ``start:end`` align with the item
    starting at ``item_start``. ``text_key`` distinguishes different texts with a duplicate or null
    id. There are no false negatives under ``rule``. Null and empty texts never match, and duplicate
    rows are reported once.
    """
    items_df = benchmark.select("item_id", _words().alias("words"))
    items_df = items_df.withColumn("item_words", F.size("words"))
    index_df = store(
        _with_context(
            _extract_seeds(items_df, rule), rule, "item_place", "item_context"
        )
    )
    texts_df = documents.select(
        "doc_id", _text_key().alias("text_key"), _words().alias("words")
    )
    candidates_df = apply_bloom_filter(_extract_seeds(texts_df, rule), index_df, "seed")
    hits_df = lookup_join(
        store(_with_context(candidates_df, rule, "place", "context")),
        index_df,
        ["seed"],
    )

    aligned_df = _verify_hits(hits_df, rule).withColumn(
        "shift", F.col("place") - F.col("item_place")
    )
    start = F.min(F.col("place") + F.col("first"))
    return (
        aligned_df.groupBy("doc_id", "text_key", "item_id", "item_words", "shift")
        .agg(
            start.alias("start"), F.max(F.col("place") + F.col("last") + 1).alias("end")
        )
        .withColumn("item_start", F.col("start") - F.col("shift"))
        .select(
            "doc_id", "text_key", "item_id", "start", "end", "item_start", "item_words"
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, overlap_words, item_share`` for every input row.

    ``overlap_words`` is the length of the longest overlap, and ``item_share`` is the largest
    fraction of an item covered. If the benchmark is empty, no rows are flagged.
    """
    length = F.col("end") - F.col("start")
    metrics_df = (
        find_overlaps(documents, benchmark, rule)
        .groupBy("text_key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(length).cast("long").alias("overlap_words"),
            F.max(length / F.col("item_words")).alias("item_share"),
        )
    )
    keys_df = documents.select("doc_id", _text_key().alias("text_key"))
    joined_df = lookup_join(store(keys_df), store(metrics_df), ["text_key"], "left")
    metric_cols = ["n_items", "overlap_words", "item_share"]
    is_contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return joined_df.select("doc_id", is_contaminated, *metric_cols).fillna(
        0, metric_cols
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all input columns."""
    contaminated_df = store(
        find_overlaps(documents, benchmark, rule).select("text_key").distinct()
    )
    df = documents.select(
        F.struct("*").alias("document"), _text_key().alias("text_key")
    )
    return bloom_filtered_join(df, contaminated_df, "text_key", "left_anti").select(
        "document.*"
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(normalized_text()), F.lit(_WORD_PATTERN), 0)


def _text_key() -> Column:
    return F.unhex(F.md5(normalized_text()))


def _max_seed_offset(rule: OverlapRule) -> int:
    """Return the maximum offset, in words, of a seed within a window that contains it."""
    return rule.window - min(map(len, rule.masks))


def _extract_seeds(texts_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per mask and valid position, with ``seed, stretch, offset, words``."""
    margin = _max_seed_offset(rule)
    words = F.col("words")
    padding = F.array_repeat(F.lit(None).cast("string"), rule.window)
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(_CHUNK_WORDS)
    )
    padded_words = F.concat(F.slice(padding, 1, margin), words, padding)
    padded_df = texts_df.withColumns({"starts": starts, "padded": padded_words}).drop(
        "words"
    )

    def slice_chunk(start: Column) -> Column:
        chunk_words = F.slice("padded", start + 1, margin + _CHUNK_WORDS + rule.window)
        return F.struct(start.alias("stretch"), chunk_words.alias("words"))

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_words = [
            words[F.col("offset") + (margin + pos)] for pos in _mask_positions(mask)
        ]
        return F.when(
            seed_words[-1].isNotNull(), F.xxhash64(F.lit(mask_index), *seed_words)
        )

    offsets = F.sequence(
        F.lit(0), F.greatest(F.size(words) - margin - rule.window - 1, F.lit(0))
    )
    return (
        padded_df.select("*", F.inline(F.transform("starts", slice_chunk)))
        .drop("starts", "padded")
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "seed", F.explode(F.array(*starmap(hash_seed, enumerate(rule.masks))))
        )
        .filter("seed IS NOT NULL")
    )


def _with_context(
    seeds_df: DataFrame, rule: OverlapRule, pos_col: str, context_col: str
) -> DataFrame:
    """Replace the chunk columns with the seed's word index and the words of all its windows."""
    context = F.slice(
        "words", F.col("offset") + 1, _max_seed_offset(rule) + rule.window
    )
    df = seeds_df.withColumns(
        {pos_col: F.col("stretch") + F.col("offset"), context_col: context}
    )
    return df.drop("stretch", "offset", "words")


def _verify_hits(hits_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each qualifying window's ``first`` and ``last`` match offset, relative to the seed."""
    margin = _max_seed_offset(rule)
    context = F.col("context")
    item_context = F.col("item_context")
    matching_offsets = F.filter(
        F.sequence(F.lit(-margin), F.lit(rule.window - 1)),
        lambda offset: context[offset + margin] == item_context[offset + margin],
    )
    min_matches = F.least(F.lit(rule.window - rule.substitutions), "item_words")
    spans = F.transform(
        "equal",
        lambda first, i: F.struct(
            first.alias("first"), F.get("equal", i + min_matches - 1).alias("last")
        ),
    )
    valid_spans = F.filter(
        spans, lambda span: span["last"] - span["first"] < rule.window
    )
    eligible_df = hits_df.filter(F.col("item_words") >= min(map(len, rule.masks)))
    return eligible_df.withColumn("equal", matching_offsets).select(
        "*", F.inline(valid_spans)
    )
