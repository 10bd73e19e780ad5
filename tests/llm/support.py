"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "ba ke ti lo mu ra se vi no pu dre fla gri cho é ü ñ".split()

# Synthetic texts with characters and patterns that tokenizers and splitters often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "it's they'RE we'll 'd ''s 'tis 'r",
    "a  b   c\t\td \n e\r\n f g\u0085h\x1ci  ",
    "x \n<|endoftext|>y<|endoftext|><|endoftext|>'s <|endoftext",
    "|> Größe 12345.678 日本語のテキスト 👩‍👩‍👧 \x00 é",
    "a" * 301 + " " + "=" * 500 + " " * 70 + "0123456789" * 20,
]


def generate_text(seed, n_words):
    """Return a text of `n_words` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus one with a dot in its name."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "odd.name")])


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def query_duckdb(data_dir, statement):
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(statement).fetchall()
