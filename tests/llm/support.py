"""Helpers for building small test corpora. All texts, names and numbers in this directory are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.landing import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das mit sich des auf für".split(),
}
SYLLABLES = "ka lo mir sen tu bra nel vo shi dan re pol".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two words",
    "ÉCOLE école İstanbul ẞ J̌ ǅ 😀 漢字 no break\x1c\x85 end",
    "nul\x00byte <|endoftext|> it's\r\nwindows\r\n",
    "x" * 50_000,
]


def generate_text(seed, n_words, lang="en"):
    """Generate sentences that mix random pseudo-words with the language's function words."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(function_words) + 1)]
    words = []
    for position in range(n_words):
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(3, 4)))
        word = (
            rng.choices(function_words, weights)[0]
            if rng.random() < 0.35
            else pseudo_word
        )
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def document(doc_id, text, lang="en", source="src0"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def documents(texts, first_id=0):
    return [document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def create_docs_df(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df, *names):
    """Add string columns with the given names, plus one with a dotted name that requires quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def write_input_tables(input_dir, **tables):
    """Write the tables as Parquet job inputs and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def sample_rows(table):
    return pq.read_table(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01" / f"{table}.parquet"
    ).to_pylist()


def least_connected(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using a brute-force graph search."""
    labels = {}
    for start in sorted(nodes):
        frontier = [] if start in labels else [start]
        labels.setdefault(start, start)
        while frontier:
            current = frontier.pop()
            neighbors = [
                node for node in nodes if node not in labels and has_edge(current, node)
            ]
            labels |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return labels
