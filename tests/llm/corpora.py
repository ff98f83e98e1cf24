"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from chattertape.llm.corpus import TABLES

# Synthetic texts that are empty, blank, tiny, repetitive, very long or in non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "a" * 5000,
    "ab " * 700,
    "ab " * 700,
    "nul\x00byte\x00\x00 no\xa0break space",
    "日本語のテキスト 😀 " * 30,
    " ".join(f"w{number}" for number in range(30_000)),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, syllables="ba ke li mo nu ra se ti vo zé"
) -> str:
    """Generate a text of ``n_words`` random words, each with one to three syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assign_random_ids(texts, seed=0) -> dict:
    """Key the texts by random IDs, which are sparse, unordered and may be negative."""
    ids = random.Random(seed).sample(range(-50, 20 * len(texts)), len(texts))
    return dict(zip(ids, texts))


def make_docs_df(spark, texts: dict, n_partitions=3):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return df.repartition(n_partitions)


def index_by_doc_id(docs) -> dict:
    docs = docs.collect()
    docs_by_id = {row.doc_id: row for row in docs}
    assert len(docs_by_id) == len(docs)
    return docs_by_id


def write_corpus(spark, data_dir, **tables) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
