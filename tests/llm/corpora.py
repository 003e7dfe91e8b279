"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ñu".split()
# Column names that the operators use internally.
COLLIDING_COLUMNS = """key row carried node size spans kept score words epoch data ids votes _route word part
    first good toxic leaf proof root copy slice position prefix_tokens next place range""".split()
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Build rows for ``texts`` with ids starting at 0, followed by edge cases.

    The edge cases include nulls, blanks, a long text, and duplicate rows and ids.
    """
    duplicate_text = generate_text(901, 60)
    edge_cases = [
        (1000, None, None, None, None),
        (1001, "", "en", "web", 0),
        (1002, " \t\n\x0b\x0c\r", "en", "", 6),
        (1003, generate_text(900, 30_000), "en", "books", None),
        (1004, duplicate_text, "en", "web", len(duplicate_text)),
        (1004, duplicate_text, "en", "web", len(duplicate_text)),
        (1004, generate_text(902, 60), "fr", None, 1),
        (None, generate_text(903, 60), "en", "web", 1),
        (-5, "Ünï cödé \U0001f600 \x00 漢字 ΑΣ İx", "en", "web", 1),
    ]
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ] + edge_cases


def make_df_with_colliding_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    df = create_small_df(spark, rows, schema)
    extra_columns = (name for name in COLLIDING_COLUMNS if name not in df.columns)
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def write_corpus(
    spark: SparkSession, output_dir, rows: list[tuple], labels: Iterable = ()
) -> str:
    """Write the documents (with colliding columns) and labels tables and return their directory."""
    make_df_with_colliding_columns(spark, rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_small_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
