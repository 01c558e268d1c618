"""A class-based n-gram model (Brown et al. 1992): P(word | history) = P(class | earlier classes) P(word | class).

*Tokens* are a text's ASCII-lowercased words followed by one end-of-text (EOS) token. Exchange clustering assigns a
class to each *unit*. A word that reaches ``min_count`` is its own unit, while rarer words have too little context to
be clustered individually and share one unit per suffix bucket. Every word keeps its own count, however rare, so the
vocabulary grows with the corpus and stays a DataFrame. Only its bounded *head* of frequent words is broadcast. This
removes the hot keys, so the join that looks up the remaining counts and classes is not skewed.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from lurewatch.llm.arrays import (
    binary_array,
    split_by_weight,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from lurewatch.llm.sharing import share
from lurewatch.llm.sparse_counts import BLOCK_SCHEMA
from lurewatch.llm.staging import bucketed_join_conf, stage, stage_bucketed
from lurewatch.llm.texts import Words, select_id_and_text, map_texts, text_chunks
from lurewatch.llm.word_classes import (
    CELL_COUNTS_SCHEMA,
    UnitVocabulary,
    to_sparse_counts,
    count_bigrams,
    fit_word_classes,
    sum_cell_counts,
)
from lurewatch.operators.bounded import (
    MAX_SUMMARY_ROWS,
    broadcast_if_small,
    collect_summary,
    create_local_df,
)
from lurewatch.operators.lookups import LookupTable
from lurewatch.sources.storage import MAX_BUCKETS, current_version, new_version

# Words are bucketed by their last three bytes, modulo this prime.
_SUFFIX_BUCKETS = 1021
_FIRST_WORD_ID = 1 + _SUFFIX_BUCKETS
_MAX_HEAD_WORD_BYTES = 48
_LEVELS_PER_DOUBLING = 8
_TOKEN_BATCH_SIZE = 2**20
_TOKENS_PER_ROW = 2**12
_ROWS_PER_LOT = 2**8
_TOKENS_PER_BUCKET = 2**21
_UNIT_DTYPE = np.dtype("<i4")
_RARE_WORDS_SCHEMA = "rare_words array<struct<word: binary, place: int>>"
_PARAMETERS_SCHEMA = "settings string, classes array<long>, ngrams array<double>, class_words array<double>"


@dataclass(frozen=True)
class ModelSettings:
    order: int = 3
    classes: int = 32
    exchange_steps: int = 8
    # Words that occur at least this often are clustered individually.
    min_count: int = 20
    # Pseudocount added to each word, and to one unknown word per class.
    emission_prior: float = 1.0
    # Smoothing weight, in tokens, of the next lower-order distribution.
    transition_prior: float = 1000.0
    # Maximum number of words to broadcast instead of join. Does not affect the fitted model.
    head_words: int = 200_000


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    suffix_indices = np.maximum(offsets[1:, None] - np.arange(1, 4), offsets[:-1, None])
    return data[suffix_indices] @ 256 ** np.arange(3) % _SUFFIX_BUCKETS


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent words and their counts. The first ``placed`` get their own unit ids, after the suffix units."""

    words: pa.Array
    counts: np.ndarray
    placed: int

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in the head (-1 if absent) and the unit ids of all tokens, including EOS.

        A word outside the head gets its suffix unit, which is overridden later if it is clustered individually.
        """
        distinct_words, codes = words.coded()
        positions = pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy()
        units = np.where(
            (positions >= 0) & (positions < self.placed),
            _FIRST_WORD_ID + positions,
            1 + _hash_suffixes(distinct_words),
        )
        return positions[codes], np.insert(units[codes], words.offsets[1:], 0)


def _encode_ngrams(tokens: np.ndarray, base: int, order: int) -> np.ndarray:
    """Encode each token and its history as an ``order``-digit number, padding the start of each text with EOS."""
    previous = np.roll(tokens, 1)
    ngram_ids = tokens
    lagged = tokens
    for lag in range(1, order):
        lagged = np.where(previous == 0, 0, np.roll(lagged, 1))
        ngram_ids = ngram_ids + lagged * base**lag
    return ngram_ids


def _build_vocabulary(texts_df: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its suffix bucket (``ending``) and count (``n``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            distinct_words, codes = _tokenize(chunk["text"]).coded()
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "ending": _hash_suffixes(distinct_words),
                    "n": np.bincount(codes),
                }
            )

    counts_df = texts_df.mapInArrow(count_words, "word binary, ending long, n long")
    return stage(
        counts_df.groupBy("word").agg(
            F.max("ending").alias("ending"), F.sum("n").alias("n")
        ),
        "vocabulary",
    )


def _build_head_vocabulary(
    vocab_df: DataFrame, settings: ModelSettings
) -> HeadVocabulary:
    """Collect at most ``head_words`` frequent words, taking the cutoff from a histogram to avoid a global sort."""
    count_bin = floor(log2("n") * _LEVELS_PER_DOUBLING)
    short_words_df = vocab_df.filter(length("word") <= _MAX_HEAD_WORD_BYTES).select(
        "word", "n"
    )
    histogram = sum_cell_counts(
        short_words_df.select(count_bin.alias("cell"), lit(1).alias("n")),
        64 * _LEVELS_PER_DOUBLING,
    )
    min_bin = int((np.cumsum(histogram[::-1]) > settings.head_words).sum())
    head = collect_summary(
        short_words_df.filter(count_bin >= min_bin), settings.head_words
    )
    head = head.sort_by([("n", "descending"), ("word", "ascending")])
    counts = head["n"].to_numpy()
    num_word_units = int((counts >= settings.min_count).sum())
    return HeadVocabulary(
        head["word"].cast(pa.large_binary()).combine_chunks(), counts, num_word_units
    )


def _is_long_word() -> Column:
    return length("word") > _MAX_HEAD_WORD_BYTES


def _is_tail_word(head: HeadVocabulary, settings: ModelSettings) -> Column:
    """Return a predicate for words that reach ``min_count`` but are not in the head."""
    is_outside_head = (
        _is_long_word() | (col("n") < int(head.counts[-1]))
        if len(head.counts)
        else lit(True)
    )
    return is_outside_head & (col("n") >= settings.min_count)


def _build_tail_vocabulary(
    vocab_df: DataFrame, head: HeadVocabulary, settings: ModelSettings
) -> DataFrame:
    """Return ``word``, ``n`` and ``unit`` for the tail words. Unit ids continue the head's numbering and order."""
    tail_df = vocab_df.filter(_is_tail_word(head, settings)).orderBy(
        _is_long_word(), desc("n"), "word"
    )
    tail_df = tail_df.selectExpr(
        "word",
        "n",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS id",
    )
    tail_df = stage(tail_df, "tail-words")
    partition_stats = collect_summary(
        tail_df.groupBy("part").agg(F.min("id"), count("*"))
    ).sort_by("part")
    partition_ids, min_ids, row_counts = (
        column.to_numpy() for column in partition_stats.columns
    )
    id_offsets = (
        _FIRST_WORD_ID + head.placed + lengths_to_offsets(row_counts)[:-1] - min_ids
    )
    offsets_df = create_local_df(
        tail_df.sparkSession,
        zip(partition_ids.tolist(), id_offsets.tolist()),
        "part int, shift long",
    )
    return tail_df.join(broadcast(offsets_df), "part").selectExpr(
        "word", "n", "id + shift AS unit"
    )


def _build_code_columns(
    words: Words, positions: np.ndarray, codes: np.ndarray
) -> list[pa.Array]:
    """Build each text's ``codes`` (a unit or class id per token, as bytes) and ``rare_words`` (not in the head)."""
    rare_indices = np.flatnonzero(positions < 0)
    token_offsets = words.offsets + np.arange(len(words.offsets))
    rare_offsets = np.searchsorted(rare_indices, words.offsets)
    text_positions = pa.array(
        rare_indices - words.offsets[parent_indices(rare_offsets)], pa.int32()
    )
    rare_words = pa.StructArray.from_arrays(
        [words.values.take(rare_indices), text_positions], ["word", "place"]
    )
    return [
        binary_array(codes.view(np.uint8), token_offsets * codes.itemsize),
        list_array(rare_words, rare_offsets),
    ]


def _collect_revisions(code: str) -> Column:
    """Aggregate the non-null values of column ``code`` into ``revisions``, a list of (position, code) overrides."""
    revision = struct("place", col(code).cast("int").alias("code"))
    return collect_list(when(col(code).isNotNull(), revision)).alias("revisions")


def _apply_revisions(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[tuple]:
    """Yield each chunk of rows, its flattened ``codes`` with ``revisions`` applied, and the row offsets into them."""
    for batch in batches:
        token_counts = pc.binary_length(batch["codes"]).to_numpy() // kind.itemsize
        for start, end in split_by_weight(token_counts, _TOKEN_BATCH_SIZE):
            chunk, offsets = batch.slice(start, end - start), lengths_to_offsets(
                token_counts[start:end]
            )
            codes = flatten_bytes(chunk["codes"])[0].view(kind).astype(np.int64)
            positions, new_codes = (
                field.to_numpy() for field in chunk["revisions"].flatten().flatten()
            )
            row_starts = np.repeat(
                offsets[:-1], chunk["revisions"].value_lengths().fill_null(0).to_numpy()
            )
            codes[row_starts + positions] = new_codes
            yield chunk, codes, offsets


def _pack_codes(codes: np.ndarray) -> bytes:
    """Byte-shuffle and compress the codes. Frequent words have small codes, so the byte planes compress well."""
    byte_planes = codes.view(np.uint8).reshape(len(codes), -1).T.ravel()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_codes(packed: pa.BinaryScalar, kind: np.dtype) -> np.ndarray:
    data = packed.as_py()
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(kind.itemsize, -1), axis=1).view(kind).ravel()


def _with_bucket_key(rows: DataFrame) -> DataFrame:
    """Add the bucket key ``lot``. Consecutive rows share it, so a task writes to few buckets however many exist."""
    return rows.withColumn("lot", expr(f"row DIV {_ROWS_PER_LOT}"))


def _encode_texts_as_units(
    texts_df: DataFrame, head_bc: Broadcast, tail_df: DataFrame, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the texts as unit ``codes`` from the head lookup, and the ``row`` and ``place`` of each tail ``unit``.

    Each row holds several whole texts, compressed. The rows are bucketed, so later joins shuffle only the positions.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = _tokenize(chunk["text"])
            positions, units = head_bc.value.look_up(words)
            text_offsets = words.offsets + np.arange(len(words.offsets))
            row_offsets = text_offsets[
                run_offsets(text_offsets[:-1] // _TOKENS_PER_ROW)
            ]
            rare_indices = np.flatnonzero(positions < 0)
            token_indices = rare_indices + parent_indices(
                np.searchsorted(rare_indices, words.offsets)
            )
            rare_offsets = np.searchsorted(token_indices, row_offsets)
            row_positions = pa.array(
                token_indices - row_offsets[parent_indices(rare_offsets)], pa.int32()
            )
            rare_words = pa.StructArray.from_arrays(
                [words.values.take(rare_indices), row_positions], ["word", "place"]
            )
            codes = [
                _pack_codes(row_units)
                for row_units in np.split(units.astype(_UNIT_DTYPE), row_offsets[1:-1])
            ]
            yield pa.record_batch(
                {"codes": codes, "rare_words": list_array(rare_words, rare_offsets)}
            )

    encoded_df = texts_df.mapInArrow(
        encode_batches, f"codes binary, {_RARE_WORDS_SCHEMA}"
    )
    encoded_df = _with_bucket_key(
        encoded_df.withColumn("row", monotonically_increasing_id())
    )
    encoded_df = stage_bucketed(encoded_df, "unit-texts", "lot", buckets)
    positions_df = (
        encoded_df.select("row", inline("rare_words"))
        .join(broadcast_if_small(tail_df), "word")
        .drop("word")
    )
    return encoded_df.drop("rare_words"), stage(positions_df, "tail-places")


def _repartition_to_buckets(places: DataFrame, buckets: int) -> DataFrame:
    """Co-partition ``places`` with the bucketed texts. Otherwise Spark would shuffle the side with fewer partitions."""
    return _with_bucket_key(places).repartition(buckets, "lot")


def _with_revisions(coded: DataFrame, places: DataFrame, code: str) -> DataFrame:
    revisions_df = places.groupBy("lot", "row").agg(_collect_revisions(code))
    return coded.join(revisions_df.hint("shuffle_hash"), ["lot", "row"], "left")


def _apply_packed_revisions(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[np.ndarray]:
    """Decompress each row's codes, apply its ``revisions`` and yield the codes in chunks."""

    def unpack_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array(
                [_unpack_codes(packed, kind).tobytes() for packed in batch["codes"]],
                pa.large_binary(),
            )
            yield pa.record_batch({"codes": codes, "revisions": batch["revisions"]})

    return (codes for _, codes, _ in _apply_revisions(unpack_batches(), kind))


def _count_unit_bigrams(
    coded: DataFrame, places: DataFrame, units: UnitVocabulary
) -> DataFrame:
    def count_partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return count_bigrams(_apply_packed_revisions(batches, _UNIT_DTYPE), units)

    return _with_revisions(coded, places, "unit").mapInArrow(
        count_partition_bigrams, BLOCK_SCHEMA
    )


def _count_class_ngrams(
    coded: DataFrame,
    places: DataFrame,
    classes: np.ndarray,
    settings: ModelSettings,
    buckets: int,
) -> np.ndarray:
    """Count class n-grams. Head units are mapped to ``classes`` before the join; tail classes come from ``places``."""
    num_ngrams, classes = settings.classes**settings.order, classes.astype(
        np.min_scalar_type(settings.classes)
    )

    def map_units_to_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [
                _pack_codes(classes[_unpack_codes(packed, _UNIT_DTYPE)])
                for packed in batch["codes"]
            ]
            yield pa.record_batch(
                {"codes": pa.array(codes, pa.binary()), "row": batch["row"]}
            )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_ngrams, np.int64)
        for tokens in _apply_packed_revisions(batches, classes.dtype):
            counts += np.bincount(
                _encode_ngrams(tokens, settings.classes, settings.order),
                minlength=num_ngrams,
            )
        yield to_sparse_counts(counts)

    texts_df = _with_bucket_key(
        coded.mapInArrow(map_units_to_classes, "codes binary, row long")
    )
    texts_df = stage_bucketed(texts_df, "class-texts", "lot", buckets)
    counts_df = _with_revisions(
        texts_df, _repartition_to_buckets(places, buckets), "class"
    ).mapInArrow(count_partition_ngrams, CELL_COUNTS_SCHEMA)
    return sum_cell_counts(counts_df, num_ngrams).reshape(
        [settings.classes] * settings.order
    )


def _transition_probabilities(ngrams: np.ndarray, prior: float) -> np.ndarray:
    """Compute P(class | history), recursively smoothed towards lower orders, with add-one smoothing for unigrams."""
    if ngrams.ndim == 1:
        return (ngrams + 1) / (ngrams + 1).sum()
    return (ngrams + prior * _transition_probabilities(ngrams.sum(axis=0), prior)) / (
        ngrams.sum(axis=-1, keepdims=True) + prior
    )


@dataclass(frozen=True)
class ClassModel:
    settings: ModelSettings
    vocabulary: DataFrame  # ``word``, ``n`` and, for tail words, ``class``
    head: HeadVocabulary
    classes: np.ndarray  # class of each unit returned by the head lookup
    ngrams: np.ndarray  # class n-gram counts, with one axis per n-gram position
    class_words: np.ndarray  # number of distinct words in each class

    @property
    def class_tokens(self) -> np.ndarray:
        return self.ngrams.reshape(-1, self.settings.classes).sum(axis=0)

    @property
    def tokens(self) -> int:
        return int(self.ngrams.sum())

    @property
    def distinct_tokens(self) -> int:
        return int(self.class_words.sum()) + (self.tokens > 0)

    def class_terms(self) -> np.ndarray:
        """Return a token's log10 probability for each class n-gram, excluding the word's own smoothed count term."""
        denominators = self.class_tokens + self.settings.emission_prior * (
            self.class_words + 1
        )
        denominators[0] = 1
        return np.log10(
            _transition_probabilities(self.ngrams, self.settings.transition_prior)
            / denominators
        ).ravel()

    def save(self, path: str) -> None:
        """Save the model as a new version at ``path``: a ``vocabulary`` table and a single-row ``parameters`` table."""
        spark = self.vocabulary.sparkSession
        arrays = (
            array.ravel().tolist()
            for array in (self.classes, self.ngrams, self.class_words)
        )
        params_df = create_local_df(
            spark, [(json.dumps(asdict(self.settings)), *arrays)], _PARAMETERS_SCHEMA
        )
        with new_version(spark, path) as version_dir:
            self.vocabulary.write.parquet(f"{version_dir}/vocabulary")
            params_df.write.parquet(f"{version_dir}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassModel":
        """Load the latest model saved at ``path``. Scoring does not require the training texts."""
        if (version_dir := current_version(spark, path)) is None:
            raise FileNotFoundError(f"No model at {path}")
        vocab_df, params_df = (
            spark.read.parquet(f"{version_dir}/{name}")
            for name in ("vocabulary", "parameters")
        )
        settings_json, *arrays = params_df.first()
        settings, (classes, ngrams, class_words) = ModelSettings(
            **json.loads(settings_json)
        ), map(np.array, arrays)
        ngrams = ngrams.reshape([settings.classes] * settings.order)
        return cls(
            settings,
            vocab_df,
            _build_head_vocabulary(vocab_df, settings),
            classes,
            ngrams,
            class_words,
        )


def fit_class_model(
    docs_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> ClassModel:
    """Fit the model on all rows, treating null text as empty. Empty input gives uniform class probabilities."""
    if (
        settings.classes < 2
        or settings.order < 1
        or settings.classes**settings.order > MAX_SUMMARY_ROWS
    ):
        raise ValueError(
            f"A model needs two classes, and may have at most {MAX_SUMMARY_ROWS} n-grams of classes"
        )
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df).select("text")
    vocab_df = _build_vocabulary(texts_df)
    head = _build_head_vocabulary(vocab_df, settings)
    tail_df = _build_tail_vocabulary(vocab_df, head, settings)
    meets_min_count = col("n") >= settings.min_count
    num_word_units, num_tokens = vocab_df.agg(
        count_if(meets_min_count), zeroifnull(F.sum("n"))
    ).first()
    units = UnitVocabulary(
        _FIRST_WORD_ID,
        _FIRST_WORD_ID + head.placed,
        _FIRST_WORD_ID + num_word_units,
        num_tokens,
    )
    buckets = min(
        max(num_tokens // _TOKENS_PER_BUCKET, spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )
    encoded_df, positions_df = _encode_texts_as_units(
        texts_df, share(spark, head), tail_df.drop("n"), buckets
    )
    with bucketed_join_conf(spark):
        bigrams_df = _count_unit_bigrams(
            encoded_df, _repartition_to_buckets(positions_df, buckets), units
        )
        classes = fit_word_classes(
            bigrams_df, units, settings.classes, settings.exchange_steps
        )

    words_per_suffix = sum_cell_counts(
        vocab_df.filter(~meets_min_count).selectExpr("ending AS cell", "1 AS n"),
        _SUFFIX_BUCKETS,
    )
    class_words = np.bincount(
        classes.head[1:],
        np.append(words_per_suffix, np.ones(head.placed)),
        settings.classes,
    )
    class_words += sum_cell_counts(
        classes.tail.selectExpr("class AS cell", "1 AS n"), settings.classes
    )
    with bucketed_join_conf(spark):
        ngrams = _count_class_ngrams(
            encoded_df,
            positions_df.join(classes.tail, "unit"),
            classes.head,
            settings,
            buckets,
        )
    non_tail_df = vocab_df.filter(~_is_tail_word(head, settings)).selectExpr(
        "word", "n", "int(null) AS class"
    )
    vocab_df = non_tail_df.unionByName(
        tail_df.join(classes.tail, "unit", "left").drop("unit")
    )
    return ClassModel(settings, vocab_df, head, classes.head, ngrams, class_words)


def _head_scores(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores for each text, excluding the class terms and the counts of its ``rare_words``."""
    head_bc = share(docs_df.sparkSession, model.head)
    settings = model.settings
    eos_count = model.class_tokens[0]
    classes = model.classes.astype(np.min_scalar_type(settings.classes))

    def score_batch(texts: pa.Array) -> list:
        words = _tokenize(texts)
        positions, units = head_bc.value.look_up(words)
        known_indices = np.flatnonzero(positions >= 0)
        row_indices = parent_indices(words.offsets)[known_indices]

        def sum_log_counts(prior: float) -> np.ndarray:
            """Sum log10(count + prior) per text, treating rare words as unknown until their counts are joined."""
            head_terms = np.bincount(
                row_indices,
                np.log10(head_bc.value.counts / prior + 1)[positions[known_indices]],
                len(texts),
            )
            return head_terms + np.diff(words.offsets) * np.log10(prior)

        return [
            np.diff(words.offsets) + 1,
            np.bincount(row_indices, minlength=len(texts)) + (eos_count > 0),
            sum_log_counts(1) + np.log10(eos_count + 1),
            sum_log_counts(settings.emission_prior),
            *_build_code_columns(words, positions, classes[units]),
        ]

    output_schema = f"n_tokens long, n_known long, base_score double, score double, codes binary, {_RARE_WORDS_SCHEMA}"
    return map_texts(select_id_and_text(docs_df), score_batch, output_schema)


def _with_class_score(rows: DataFrame, model: ClassModel) -> DataFrame:
    """Replace the class ``codes`` and ``revisions`` columns with ``class_score``, the sum of the class terms."""
    class_terms = model.class_terms()
    settings = model.settings
    input_cols = ["codes", "revisions"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, classes, offsets in _apply_revisions(
            batches, np.min_scalar_type(settings.classes)
        ):
            scores = np.add.reduceat(
                class_terms[_encode_ngrams(classes, settings.classes, settings.order)],
                offsets[:-1],
            )
            yield chunk.drop_columns(input_cols).append_column(
                "class_score", pa.array(scores)
            )

    return rows.mapInArrow(
        score_batches, rows.drop(*input_cols).withColumn("class_score", lit(0.0)).schema
    )


def score_texts(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability, ``base_score`` is the same under an add-one unigram baseline, and
    ``n_known`` counts the tokens seen in training. Null and empty texts contain only the EOS token. Rows are scored
    independently, including duplicate rows and rows with null or duplicate ids. Other columns are ignored, and empty
    input gives empty output.
    """
    partial_df = stage(
        _head_scores(docs_df, model).withColumn("row", monotonically_increasing_id()),
        "head-scores",
    )
    rare_words_df = partial_df.select("row", inline("rare_words"))
    matched_df = (
        LookupTable(model.vocabulary, ["word"])
        .attach(rare_words_df, col("row"))
        .filter("n > 0")
    )
    rare_scores_df = matched_df.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("n") + 1)).alias("rare_base"),
        F.sum(log10(col("n") / model.settings.emission_prior + 1)).alias("rare_score"),
        _collect_revisions("class"),
    )
    base_log_norm = (
        col("n_tokens") * np.log10(model.tokens + model.distinct_tokens + 1).item()
    )
    scores_df = _with_class_score(
        partial_df.drop("rare_words").join(rare_scores_df, "row", "left"), model
    ).select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("base_score") + zeroifnull("rare_base") - base_log_norm).alias(
            "base_score"
        ),
        (col("score") + col("class_score") + zeroifnull("rare_score")).alias("score"),
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )
