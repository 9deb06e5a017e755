"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Each text is sketched by one-permutation hashing with optimal densification (Shrivastava, 2017),
   and documents with identical shingle sets are collapsed to one representative.
2. Each band of a sketch is hashed to a bucket. Candidate pairs are the edges of a star graph
   centred on the bucket's smallest id, so a bucket of n documents costs n - 1 comparisons.
3. Star edges can miss members that are similar to each other but not to the centre. Those buckets
   are resolved exactly by prefix filtering (Xiao, Wang, Lin and Yu, 2008), so bucket size is never
   capped.

Every candidate pair is verified against the two full sets of 64-bit shingle hashes.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.bloom import apply_bloom_filter, bloom_filtered_join
from aerostrata.llm.components import find_connected_components
from aerostrata.llm.frames import (
    sizes_to_bounds,
    select_id_and_text,
    to_list_array,
    map_chunks,
    bounds_to_segment_ids,
    run_bounds,
    store,
)
from aerostrata.llm.words import Words, combine_hashes, splitmix64
from aerostrata.operators.joins import lookup_join
from aerostrata.sources.scratch import materialize_with_cleanup


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings; documents match at a Jaccard similarity of ``min_percent`` or more.

    A shingle set holds the distinct n-grams of ``shingle_words`` words, ASCII-lowercased; a shorter
    text has one shingle of all its words. A pair with similarity s shares no bucket with
    probability about ``(1 - s ** band_rows) ** bands``: by default 5 in a million at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Null or blank texts never match. Duplicate rows get the same result, and different texts
    with the same id can merge their groups. A row with a null id has no component and is kept.
    """
    return materialize_with_cleanup(
        lambda: _assign_groups(select_id_and_text(documents), similarity), keep=store
    )


def _assign_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = store(_compute_sketches(texts, similarity))
    eligible = sketches.filter("set_id IS NOT NULL")
    first_doc = F.min(F.struct("doc_id", "buckets")).alias("first")
    representatives = store(
        eligible.groupBy("set_id").agg(first_doc).select("set_id", "first.*")
    )

    star_edges = store(_build_star_edges(representatives))
    edges = store(star_edges.selectExpr("centre AS a", "doc_id AS b").distinct())
    vertices = edges.select(F.explode(F.array("a", "b")).alias("doc_id"))
    candidates = apply_bloom_filter(texts, vertices, "doc_id").join(
        vertices.distinct(), "doc_id", "left_semi"
    )
    sets = store(_compute_shingle_sets(candidates.distinct(), similarity))
    components = find_connected_components(_confirmed(edges, sets, similarity))

    unresolved = store(
        sets.join(_find_unresolved_documents(star_edges, components), "doc_id")
    )
    extra_edges = _confirmed(
        _prefix_filter_candidates(unresolved, similarity), sets, similarity
    )
    if not extra_edges.isEmpty():
        components = find_connected_components(
            extra_edges.union(components.select("component", "doc_id"))
        )

    component = F.coalesce("component", "doc_id").alias("component")
    set_components = representatives.join(components, "doc_id", "left").select(
        "set_id", component
    )
    labelled = lookup_join(
        sketches.drop("buckets"), store(set_components), ["set_id"], "left"
    )
    is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    groups = group_near_duplicates(documents, similarity).filter("doc_id IS NOT NULL")
    id_status = groups.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids = store(id_status.filter("NOT kept OR n > 1"))
    rows = select_id_and_text(documents, F.struct("*").alias("document"))
    deduplicated = bloom_filtered_join(
        rows, affected_ids.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select("document.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the offsets that delimit the texts."""
    hashes, text_ids, _ = Words.of(pc.ascii_lower(texts)).windows(
        shingle_words, keep_short=True
    )
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_distinct], sizes_to_bounds(is_distinct)[bounds]


def minhash_signatures(hashes: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """Return the minimum hash in each of ``bins`` equal ranges per sorted set; zeros if empty.

    Empty bins are densified by probing other bins, in an order that depends only on the bin index,
    and copying the first non-empty one. The probability that two sets agree in a bin then equals
    their Jaccard similarity.
    """
    bin_ids = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(
        np.int64
    )
    slots = bounds_to_segment_ids(bounds) * bins + bin_ids
    min_indices = run_bounds(slots)[:-1]
    signatures = np.zeros((len(bounds) - 1) * bins, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[slots[min_indices]], is_filled[slots[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled & np.repeat(np.diff(bounds) > 0, bins))
    for attempt in count():
        if not len(empty_slots):
            return signatures.reshape(-1, bins)
        all_bins = np.arange(bins)
        probe_offsets = (
            splitmix64(attempt * bins + all_bins) % np.uint64(bins)
        ).astype(np.int64) - all_bins
        probed_slots = empty_slots + probe_offsets[empty_slots % bins]
        is_hit = is_filled[probed_slots]
        signatures[empty_slots[is_hit]] = signatures[probed_slots[is_hit]]
        empty_slots = empty_slots[~is_hit]


def _hash_shingle_sets(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    segments = (hashes[start:end] for start, end in pairwise(bounds.tolist()))
    return [
        xxhash.xxh3_128_digest(segment) if len(segment) else None
        for segment in segments
    ]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    bands = similarity.bands
    rows = similarity.band_rows

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        hashes, bounds = shingle_sets(chunk["text"], shingle_words)
        banded = minhash_signatures(hashes, bounds, bands * rows).reshape(
            -1, rows, bands
        )
        buckets = combine_hashes([banded[:, row] for row in range(rows)]) + splitmix64(
            np.arange(bands)
        )
        set_ids = pa.array(_hash_shingle_sets(hashes, bounds), pa.binary())
        return {
            "n_shingles": np.diff(bounds),
            "set_id": pc.if_else(chunk["doc_id"].is_valid(), set_ids, None),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), np.arange(len(chunk) + 1) * bands
            ),
        }

    schema = "doc_id long, n_shingles long, set_id binary, buckets array<long>"
    return map_chunks(texts, sketch_chunk, schema)


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        hashes, bounds = shingle_sets(chunk["text"], shingle_words)
        shingles = to_list_array(hashes.view(np.int64), bounds)
        return {"set_id": _hash_shingle_sets(hashes, bounds), "shingles": shingles}

    return map_chunks(
        texts, shingle_chunk, "doc_id long, set_id binary, shingles array<long>"
    )


def _build_star_edges(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, centre`` for every bucket member except the centre (smallest id)."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")
    )
    centres = store(id_ranges.filter("centre < last").drop("last"))
    candidate_members = store(apply_bloom_filter(members, centres, "bucket"))
    return lookup_join(candidate_members, centres, ["bucket"]).filter(
        "doc_id != centre"
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized ``a, b`` pairs by exact Jaccard similarity; ``a`` may be very skewed."""
    if pairs.isEmpty():
        return pairs
    a_sets = sets.selectExpr("doc_id AS a", "shingles AS own")
    joined = lookup_join(pairs, a_sets, ["a"]).join(
        sets.selectExpr("doc_id AS b", "shingles"), "b"
    )
    overlap = F.size(F.array_intersect("own", "shingles")).cast("long")
    is_similar = similarity.allows(overlap, F.size("own"), F.size("shingles"))
    return store(joined.filter(is_similar).select("a", "b"))


def _find_unresolved_documents(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id, component`` for members of buckets that may contain an undetected match."""
    labelled = star_edges.drop("centre").join(components, "doc_id", "left")
    members = store(labelled.withColumn("component", F.coalesce("component", "doc_id")))
    mixed_buckets = _filter_multi_component_keys(members, "bucket").drop("count")
    return (
        lookup_join(members, mixed_buckets, ["bucket"], "left_semi")
        .drop("bucket")
        .distinct()
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    is_multi_component = (F.min("component") < F.max("component")).alias("mixed")
    counts = df.groupBy(key).agg(F.count("*").alias("count"), is_multi_component)
    return store(counts.filter("mixed").drop("mixed"))


def _prefix_filter_candidates(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate ``a, b`` pairs covering all similar sets from different components.

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by the number
    remaining in either (``left``) from their first shared shingle onwards. This prunes pairs that
    share only boilerplate, or only the common text of many edited copies, before they are generated.
    """
    postings = sets.select(
        "doc_id",
        "set_id",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared = lookup_join(
        postings, _filter_multi_component_keys(postings, "shingle"), ["shingle"]
    )
    frequency_window = Window.partitionBy("doc_id", "set_id").orderBy(
        F.desc("count"), "shingle"
    )
    remaining, size = F.col("left"), F.col("size")
    ranked = shared.withColumn(
        "left", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = store(
        ranked.filter(similarity.allows(remaining, size, remaining)).drop(
            "set_id", "count"
        )
    )

    # For each shingle, only sets outside its largest component need to probe for matches.
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
    )
    outside_largest = lookup_join(prefixes, store(shingle_stats), ["shingle"]).filter(
        "component != largest"
    )
    size_filtered = outside_largest.filter(
        similarity.allows(remaining, size, F.col("least_size"))
    )
    probes = size_filtered.selectExpr(
        "shingle",
        "doc_id AS a",
        "component AS own",
        "size AS own_size",
        "left AS own_left",
    )
    pairs = lookup_join(prefixes, store(probes), ["shingle"]).filter(
        (F.col("component") != F.col("own"))
        & similarity.allows(F.least("left", "own_left"), size, F.col("own_size"))
    )
    return store(
        pairs.selectExpr("least(a, doc_id) AS a", "greatest(a, doc_id) AS b").distinct()
    )
