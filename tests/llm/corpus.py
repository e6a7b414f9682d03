"""Small test corpora and simple reference implementations of the operators."""

import functools
import os
import random
import re
import struct
import zlib
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import duckdb
from tokenizers import Tokenizer

from yearahead.session import small_table

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two  spaces,\n\n a break   and wide\u3000 blanks  ",
    "it's they'll 12 3.5 é à … 漢字 😀 İ ß \x00 \x1c end",
    "before  <|endoftext|> after<|endoftext|>",
    " leading space",
]


def create_docs_df(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return small_table(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(
        n_partitions
    )


def generate_words(n: int, seed: int = 0) -> list[str]:
    """Generate ``n`` synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(n_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(n_words, seed))


@functools.cache
def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [
        *load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        end_id,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(as_bytes(ids))


def reference_shingles(text: str | None) -> frozenset:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left: str, right: str) -> float:
    return len(reference_shingles(left) & reference_shingles(right)) / len(
        reference_shingles(left) | reference_shingles(right)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_duplicate_groups(texts: dict, threshold_pct: int) -> dict:
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}

    def is_near_duplicate(left: frozenset, right: frozenset) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        n_common = len(left & right)
        return 100 * n_common >= threshold_pct * (len(left) + len(right) - n_common)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    return reference_connected_components(shingle_sets, edges)


def load_texts_by_id(spark, data_dir: str) -> dict:
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )


def run_corpus_sql(sql: str, **tables):
    """Run a query in DuckDB, registering each Spark DataFrame under its keyword argument name."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
