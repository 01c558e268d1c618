"""Edge-case test data and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Null, empty and blank texts, whitespace variants, non-Latin scripts, and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  padded\tby\nwhite \r\n\n space  ",
    "İstanbul ÉCOLE straße no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "漢字だけの文 😀😀 𝔘 it's we'll 12345",
    "echo " * 80,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key_id spans cuts block hits n_words fingerprint node bucket length rank host path _salt".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic sentences whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 2) for rank in range(vocab_size)], k=n_words
    )
    tokens = (
        "".join(
            "ta en ri so mu ka le di on ur".split()[int(digit)] for digit in str(rank)
        )
        for rank in ranks
    )
    return (
        "".join(word + rng.choice([" "] * 17 + [", ", ". ", ".\n"]) for word in tokens)
        .capitalize()
        .strip()
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from (doc_id, text) rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": f"site{i % 3}",
            "n_chars": text and len(text) or None,
        }
        for i, (doc_id, text) in enumerate(rows)
    ]
    fields = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_embeddings_table(
    rows: Sequence[tuple], dtype: pa.DataType = pa.float64()
) -> pa.Table:
    """Build an embeddings table from (vec_id, embedding) rows."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(dtype))
    return pa.table({"vec_id": ids, "embedding": vectors})


def make_df_with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names could conflict with operator internals."""
    for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(spark, make_documents_table(rows))


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each node's connected component using brute-force pairwise comparison."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in combinations(range(n_nodes), 2):
        if components[src] is not components[dst] and has_edge(src, dst):
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return components


def remove_duplicate_spans(texts: Sequence[str | None], window: int) -> list[list[str]]:
    """Return each text's words, excluding those in any ``window``-word n-gram that occurs more than once."""
    tokenized = list(map(words, texts))
    ngrams_by_doc = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokenized, ngrams_by_doc):
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return deduplicated
