"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.records import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "nul\0inside no\xa0break thin space \x1cfile\x85next",
    "🛫 São ÉÀ İ K ß 漢字かな 𝔘𝔫𝔦",
    "\n\nleading and trailing\n\n",
    "x" * 70_000,
    "same " * 3_000,
    "it's <|endoftext|> we'll  \n \n\n  go ' s\xa0 　 end ",
]
# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "block bucket component count document key label lane metadata position schedule score seed"
    " set_id shard size spans text_key words"
)


def random_text(seed: object, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouy"
    ]

    def random_word() -> str:
        word_id = rng.randrange(vocab_size)
        return syllables[word_id % 84] + syllables[word_id // 84 % 84]

    separators = (" ",) * 26 + (", ", ". ", ". ", ".\n")
    return (
        "".join(random_word() + rng.choice(separators) for _ in range(n_words - 1))
        + random_word()
        + "."
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = WORD.findall(text)
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    rows = zip(ids, texts, strict=True) if ids else enumerate(texts)
    return table(spark, "doc_id long, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column and columns with conflicting names, all of which operators must ignore."""
    extra_columns = {name: F.lit(name) for name in _CLASHING_COLUMNS.split()}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def write_data_folder(path: object, **tables: DataFrame) -> str:
    """Write each DataFrame to ``<path>/<name>.parquet`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``, matching the hash used by the queries."""
    return hashlib.sha256(text.encode()).hexdigest()
