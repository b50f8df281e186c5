"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    *(
        "version",
        "document",
        "key",
        "count",
        "rank",
        "lines",
        "dropped",
        "n_lines",
        "kept_text",
        "fingerprint",
    ),
    *(
        "component_id",
        "score",
        "label",
        "target",
        "toxic",
        "votes",
        "cell",
        "tokens",
        "topic",
        "probability",
    ),
    *(
        "selected",
        "shard",
        "slot",
        "length",
        "start",
        "offset",
        "training",
        "_key_hash",
        "_group",
        "with.dot",
    ),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def draw(purpose: str, value: int | str) -> float:
    """Hash a value to the same number in [0, 1) that the operators produce with seed 0."""
    data = (
        value.encode()
        if isinstance(value, str)
        else value.to_bytes(8, "little", signed=True)
    )
    return (
        xxhash.xxh64_intdigest(
            data, xxhash.xxh64_intdigest(f"{purpose} 0".encode(), 42)
        )
        >> 11
    ) / 2**53


def generate_text(seed: object, length: int = 60, vocabulary: int = 400) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    tokens = [
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    ]
    return (
        ". ".join(
            " ".join(tokens[start : start + 12]) for start in range(0, length, 12)
        )
        + "."
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    """Build rows covering nulls in each column, empty and very long texts, duplicate texts and rows, and extreme IDs."""
    shared_line = "A line that many share"
    rows = [
        make_document(
            n,
            f"{generate_text(n)}\n{shared_line}",
            "de" if n % 3 else "en",
            f"s{n % 4}",
        )
        for n in range(20, 44)
    ]
    return [
        *rows,
        rows[3],
        make_document(None, f"{shared_line}\nand no id"),
        make_document(1, None, None, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c\n"),
        make_document(
            4, f"  {shared_line.upper()}\r\n{shared_line}\nshort", source=None
        ),
        make_document(
            5, "ÄÖÜ Straße İx 😀😀 é \x00 \x1f\x85 <|endoftext|>", lang=None
        ),
        make_document(6, "One"),
        make_document(7, "one"),
        make_document(
            8, "\n".join(generate_text(("long", n % 700), 24) for n in range(2000))
        ),
        make_document(9, "x" * 3000),
        make_document(-(2**63), rows[0]["text"]),
        make_document(2**63 - 1, rows[0]["text"]),
    ]


def drop_null_ids(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["doc_id"] is not None]


def make_arrow_table(rows: list[dict], clashing: bool = False) -> pa.Table:
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def make_documents_df(
    spark: SparkSession, rows: list[dict], clashing: bool = False
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, clashing))


def write_corpus(
    data_dir: Path, rows: list[dict], labels: list[dict], clashing: bool = False
) -> str:
    pq.write_table(make_arrow_table(rows, clashing), data_dir / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.Table.from_pylist(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def make_vector_table(vectors: dict | list) -> pa.Table:
    """Build an embeddings table from an ID-to-vector mapping or a list of (ID, vector) pairs."""
    pairs = list(vectors.items() if isinstance(vectors, dict) else vectors)
    ids = [pair[0] for pair in pairs]
    embeddings = [pair[1] for pair in pairs]
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float64())),
        }
    )


def query_sorted_tuples(
    query: str, data_dir: str, table: str = "documents"
) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(query).fetchall())
