"""Small synthetic corpora that cover edge cases for the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row rank size digest block shard start length offset spans score tokens group label n"
    " component_id n_links source_key _range"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "é",
        "sch",
        "ña",
        "vo",
        "pe",
        "語",
        "zu",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_words(rng, 1)[0]
    return words


def edge_case_texts(seed: int = 1) -> dict[int, str | None]:
    """Return texts by ID: exact/near duplicates, an edit chain, boilerplate, unusual/long texts."""
    rng = random.Random(seed)
    boilerplate, duplicate_doc, chain_doc, long_doc = (
        random_words(rng, count) for count in (30, 90, 80, 9000)
    )
    documents = [random_words(rng, rng.randint(1, 70)) for _ in range(30)]
    documents += [
        random_words(rng, rng.randint(0, 12)) + boilerplate + random_words(rng, 3)
        for _ in range(50)
    ]
    documents += [duplicate_doc] * 15 + [
        apply_random_edits(rng, duplicate_doc, rng.randint(1, 3)) for _ in range(45)
    ]
    documents += [chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(12)]
    documents += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        long_doc[4000:4100],
        (passage := random_words(rng, 20)) + passage,
    ]
    texts = [" ".join(words) for words in documents]
    texts += [None, None, "", "", " \t\n", "one", "ONE", "one two", "two one", "É", "é"]
    texts += [
        "\t\r\n ".join(duplicate_doc),
        " ".join(duplicate_doc).upper(),
        "a b c\x1cd \x00 😀" * 12,
    ]
    texts += [
        "a" * 3000,
        "a" * 50,
        "a" * 49,
        "ab " * 400,
        "ab " * 13,
        "ab " * 12,
        "\0" * 70,
    ] * 2
    ids = rng.sample(range(-50, 5000), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    return dict(sorted(zip(ids, texts)))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, source])`` tuples, adding conflicting columns."""
    records = [
        (row[0], row[1], None, (*row, None)[2], row[1] and len(row[1]) or None)
        for row in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(records, schema).withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS}
    )


def make_dirty_documents_df(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build documents with duplicate rows, a duplicate ID with null text, and a null ID added."""
    rows = list(texts.items())
    return make_documents_df(
        spark, [*rows, *rows[:20], (rows[30][0], None), (None, rows[40][1])]
    )


def by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def find_components(ids: Iterable[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    roots = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
