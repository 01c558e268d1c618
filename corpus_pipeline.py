"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns, whatever their names; only ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars`` are read. All stages accept empty input. See each operator's docstring for how it handles nulls,
ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lurewatch.llm.jobs import document_pieces, document_site, read_corpus_table
from lurewatch.llm.packing import pack_pieces
from lurewatch.llm.quality import drop_low_quality
from lurewatch.llm.secret_scan import redact_secrets
from lurewatch.llm.simhash import drop_near_duplicates
from lurewatch.llm.staging import low_footprint_conf
from lurewatch.llm.substring_dedup import remove_duplicate_substrings
from lurewatch.sources.storage import (
    current_version,
    resolve_output_dir,
    load_table,
    replace_table,
)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(
        docs, read_corpus_table(spark, sf_dir, "labels"), *document_site()
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping each cluster's lowest-id row."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents that become empty as a result."""
    cleaned = remove_duplicate_substrings(docs)
    return _with_char_count(
        cleaned.filter("n_removed = 0 OR n_removed < n_words").select("row.*")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped."""
    return _with_char_count(redact_secrets(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_credentials),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet under the stage's name.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, so different input needs
    a different directory. By default, each run gets a new one under the shared directory.
    """
    run_dir = resolve_output_dir(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = f"{run_dir}/{stage_name}"
        if current_version(spark, path) is None:
            result = stage_fn(spark, docs, sf_dir)
            with low_footprint_conf(spark):
                replace_table(result, path)
        docs = load_table(spark, path)
    return docs
