"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Each document is split into overlapping reference blocks, and an index of window fingerprints
identifies the earlier blocks that share a window with it. The document is then greedily factorized
against those blocks (Kuruppu, Puglisi and Zobel, 2010). No other block could contribute a long
factor, so this covers the same words as parsing against all earlier documents.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.frames import (
    to_bytes_and_bounds,
    select_id_and_text,
    map_chunks,
    bounds_to_segment_ids,
    run_bounds,
    get_shuffle_partitions,
    store,
)
from aerostrata.llm.words import Words, find_word_boundaries
from aerostrata.operators.joins import join_null_safe

# Bytes of text per index bucket; also the chunk size a task indexes at a time.
_BUCKET_BYTES = 4 << 20
_BUCKETS_PER_PARTITION = 4
_PARSED_SCHEMA = """
    doc_id long, n_words long, n_removed long, text string,
    factors array<struct<start: long, end: long, source_id: long, source_start: long>>
"""


class Block(NamedTuple):
    """A reference block of consecutive ``words`` at word offset ``start`` in a source document."""

    source_id: int
    start: int
    words: Sequence


class Factor(NamedTuple):
    """A match between words ``start:end`` and document ``source_id`` at ``source_start``."""

    start: int
    end: int
    source_id: int
    source_start: int


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_windows: int = 64
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, text, factors`` for every input row. Words are split on
    ASCII whitespace and compared without normalization, always against the original input. Each
    removed word is dropped with its trailing whitespace; the rest of ``text`` is unchanged.
    ``factors`` lists the removed spans and the location of an earlier copy of each.
    ``block_windows`` is the number of windows per reference block and affects only performance.

    Null texts, short texts and repeats within a single document are preserved. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Fingerprints only select candidate blocks: every match is verified word by word before removal.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be positive")
    texts = select_id_and_text(documents)
    links = store(_find_source_blocks(texts, min_words, block_windows))

    # Both joins against the texts are null-safe so that they reuse the same shuffle.
    required_blocks = links.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    blocks = map_chunks(
        join_null_safe(texts, required_blocks, ["doc_id"]),
        partial(_extract_blocks, min_words=min_words, block_windows=block_windows),
        "source_id long, block long, words binary",
    )
    reference = F.struct(
        "source_id", (F.col("block") * block_windows).alias("start"), "words"
    )
    references = (
        links.join(blocks, ["source_id", "block"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(reference)).alias("references"))
    )
    joined = join_null_safe(texts, references, ["doc_id"], "left")
    return map_chunks(
        joined, partial(_parse_chunk, min_words=min_words), _PARSED_SCHEMA
    )


def find_long_factors(
    words: Sequence, blocks: Sequence[Block], min_words: int
) -> Iterator[Factor]:
    """Greedily factorize ``words`` from left to right, taking the longest match in ``blocks``.

    A word that starts no match of at least ``min_words`` is a literal. A plain greedy parse would
    miss a match that begins inside a factor and ends just after it, so the search resumes with the
    windows that span each factor's end. Consecutive factors can therefore overlap.
    """
    window_index = defaultdict(list)
    for block in blocks:
        for offset in range(len(block.words) - min_words + 1):
            window_index[hash(block.words[offset : offset + min_words])].append(
                (block, offset)
            )

    start = 0
    while start + min_words <= len(words):
        best = None
        for block, offset in window_index.get(
            hash(words[start : start + min_words]), ()
        ):
            suffix = block.words[offset:]
            end = start + _common_prefix_length(
                words[start : start + len(suffix)], suffix
            )
            if end - start >= min_words and (best is None or end > best.end):
                best = Factor(start, end, block.source_id, block.start + offset)
        if best:
            yield best
            start = best.end - min_words
        start += 1


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    if left == right:
        return len(left)
    return next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(left))


def _find_source_blocks(
    texts: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Return ``doc_id, source_id, block``, linking each repeated window to an earlier block.

    Each chunk resolves its duplicates map-side and emits each fingerprint once, so a passage shared
    by many documents does not cause skew on a single bucket or source document.
    """
    text_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        text_bytes // _BUCKET_BYTES,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts),
    )

    def index_chunk(chunk: pa.RecordBatch) -> dict:
        hashes, rows, offsets = Words.of(chunk["text"]).windows(min_words)
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        entries, links = _find_first_occurrences(
            hashes.view(np.int64), doc_ids, offsets // block_windows
        )
        bucket_ids = (entries[:, 0] >> 32) * n_buckets >> 32
        bounds = run_bounds(bucket_ids)
        links = _distinct_rows(links)
        link_bounds = np.linspace(0, len(links), len(bounds)).astype(int)
        return {
            "bucket": bucket_ids[bounds[:-1]],
            "entries": [_pack(entries[start:end]) for start, end in pairwise(bounds)],
            "links": [_pack(links[start:end]) for start, end in pairwise(link_bounds)],
        }

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        _, links = _find_first_occurrences(*_unpack(bucket["entries"]).T)
        links = np.concatenate([links, _unpack(bucket["links"])])
        return pa.table(list(links.T), ["doc_id", "source_id", "block"])

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    schema = "bucket long, entries binary, links binary"
    packed = map_chunks(texts_with_id, index_chunk, schema, chunk_bytes=_BUCKET_BYTES)
    links = packed.groupBy("bucket").applyInArrow(
        resolve_bucket, "doc_id long, source_id long, block long"
    )
    return links.distinct()


def _find_first_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint with its first document and block, and links from later documents."""
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    doc_ids = doc_ids[order]
    blocks = blocks[order]
    bounds = run_bounds(fingerprints)
    starts = bounds[:-1]
    group_ids = bounds_to_segment_ids(bounds)
    first_ids = np.minimum.reduceat(doc_ids, starts)
    duplicates = np.flatnonzero(doc_ids > first_ids[group_ids])
    blocks[duplicates] = np.iinfo(np.int64).max
    entries = np.column_stack(
        [fingerprints[starts], first_ids, np.minimum.reduceat(blocks, starts)]
    )
    return entries, np.column_stack(
        [doc_ids[duplicates], entries[group_ids[duplicates], 1:]]
    )


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort(rows.T)]
    return np.concatenate([rows[:1], rows[1:][(rows[1:] != rows[:-1]).any(axis=1)]])


def _pack(triples: np.ndarray) -> bytes:
    """Serialize as byte planes so that the high-order bytes compress well in the shuffle."""
    return triples.view(np.uint8).T.tobytes()


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(24, -1) for blob in packed
    ]
    return np.frombuffer(np.concatenate(planes, axis=1).T.tobytes(), np.int64).reshape(
        -1, 3
    )


def _extract_blocks(chunk: pa.RecordBatch, min_words: int, block_windows: int) -> dict:
    data, text_bounds = to_bytes_and_bounds(chunk["text"])
    starts, ends, bounds = find_word_boundaries(data, text_bounds)
    rows = pc.list_parent_indices(chunk["blocks"]).to_numpy()
    blocks = chunk["blocks"].flatten().to_numpy()
    first_word = bounds[rows] + blocks * block_windows
    last_word = (
        np.minimum(first_word + block_windows + min_words - 1, bounds[rows + 1]) - 1
    )
    # When two rows share an id, a block of the longer text may be out of range in the shorter one.
    in_range = first_word <= last_word
    byte_ranges = zip(starts[first_word[in_range]], ends[last_word[in_range]])
    return {
        "source_id": chunk["doc_id"].take(rows[in_range]),
        "block": blocks[in_range],
        "words": [data[start:end].tobytes() for start, end in byte_ranges],
    }


def _parse_chunk(chunk: pa.RecordBatch, min_words: int) -> dict:
    data, text_bounds = to_bytes_and_bounds(chunk["text"])
    starts, _, bounds = find_word_boundaries(data, text_bounds)
    texts = [data[start:end].tobytes() for start, end in pairwise(text_bounds)]
    n_removed = np.zeros(len(chunk), np.int64)
    factors = [[]] * len(chunk)
    for row in np.flatnonzero(chunk["references"].is_valid()):
        blocks = [
            Block(block["source_id"], block["start"], tuple(block["words"].split()))
            for block in chunk["references"][row].as_py()
        ]
        factors[row] = list(
            find_long_factors(tuple(texts[row].split()), blocks, min_words)
        )
        word_starts = starts[bounds[row] : bounds[row + 1]] - text_bounds[row]
        texts[row], n_removed[row] = _remove_factors(
            texts[row], word_starts, factors[row]
        )
    return {
        "n_words": np.diff(bounds),
        "n_removed": n_removed,
        "text": texts,
        "factors": factors,
    }


def _remove_factors(
    text: bytes, word_starts: np.ndarray, factors: list[Factor]
) -> tuple[bytes, int]:
    """Return the text without the words covered by ``factors``, and the number of words removed."""
    offsets = np.append(word_starts, len(text))
    segments = []
    byte_pos = 0
    prev_end = 0
    n_removed = 0
    for factor in factors:
        start = max(factor.start, prev_end)
        segments.append(text[byte_pos : offsets[start]])
        byte_pos = offsets[factor.end]
        prev_end = factor.end
        n_removed = n_removed + factor.end - start
    return b"".join([*segments, text[byte_pos:]]), n_removed
