import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lurewatch.llm import language_model, sparse_counts, word_classes
from lurewatch.llm.language_model import (
    ClassModel,
    ModelSettings,
    fit_class_model,
    score_texts,
)
from lurewatch.llm.texts import Words
from lurewatch.llm.word_classes import find_best_class, log_likelihood
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, to_pandas

END_TOKEN = ""


def tokens(text: str | None) -> list[str]:
    return [*words(lowercase_ascii(text)), END_TOKEN]


def reference_unigram_stats(text: str | None, counts: Counter, total: int) -> tuple:
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts),
    )


def get_word_classes(model: ClassModel, vocabulary: list[str]) -> dict[str, int]:
    _, units = model.head.look_up(Words.of(pa.array([" ".join(vocabulary)])))
    tail_classes = {
        word.decode(): class_id
        for word, _, class_id in model.vocabulary.dropna().collect()
    }
    return {
        word: tail_classes.get(word, class_id)
        for word, class_id in zip(
            [*vocabulary, END_TOKEN], model.classes[units].tolist()
        )
    }


def test_find_best_class_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    sequence = rng.zipf(1.4, 3000) % 30
    classes = np.append(0, rng.integers(1, 5, 29))

    def count_class_bigrams(assignment: np.ndarray) -> np.ndarray:
        cells = assignment[sequence] * 5 + assignment[np.roll(sequence, -1)]
        return np.bincount(cells, minlength=25).reshape(5, 5).astype(float)

    for unit in range(1, 30):
        successors, predecessors = (
            np.roll(sequence, shift)[sequence == unit] for shift in (-1, 1)
        )
        next_counts, prev_counts = (
            np.bincount(classes[neighbours[neighbours != unit]], minlength=5)
            for neighbours in (successors, predecessors)
        )
        log_likelihoods = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(30) == unit, c, classes))
            )
            for c in range(1, 5)
        ]
        best_class = find_best_class(
            count_class_bigrams(classes),
            classes[unit],
            next_counts,
            prev_counts,
            sum(successors == unit),
        )
        assert best_class == 1 + np.argmax(log_likelihoods)


def test_clustering_separates_parts_of_speech(spark):
    rng = random.Random(0)
    pos_groups = [
        [f"{pos}{i}" for i in range(7)] for pos in ("article", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 10) for _ in range(601)
    ]
    model = fit_class_model(
        documents(spark, enumerate(texts[1:])), ModelSettings(classes=8)
    )
    classes = get_word_classes(model, [word for group in pos_groups for word in group])
    classes_by_pos = [{classes[word] for word in group} for group in pos_groups]
    assert sum(map(len, classes_by_pos)) == len(set().union(*classes_by_pos))
    unseen = [(0, texts[0]), (1, " ".join(rng.sample(words(texts[0]), 30)))]
    ordered_perplexity, shuffled_perplexity = to_pandas(
        score_texts(documents(spark, unseen), model), "doc_id"
    ).perplexity
    assert ordered_perplexity < 12 and shuffled_perplexity > 2 * ordered_perplexity


def test_words_reaching_min_count_are_clustered_by_context(spark):
    # The synthetic words share a suffix, so only the preceding word distinguishes the two classes.
    contexts = ["the", "to"]
    nouns = [f"w{i:04}ing" for i in range(8400)] + ["x" * 60 + "ing", "y" * 60 + "ing"]
    texts = [" ".join([contexts[i % 2], noun] * 20) for i, noun in enumerate(nouns)]
    model = fit_class_model(
        documents(spark, enumerate(texts)),
        ModelSettings(order=2, classes=6, exchange_steps=4),
    )
    phrases = documents(
        spark, enumerate(f"{context} {noun}" for noun in nouns for context in contexts)
    )
    scores = (
        to_pandas(score_texts(phrases, model), "doc_id").score.to_numpy().reshape(-1, 2)
    )
    assert (scores.argmax(axis=1) != np.arange(len(nouns)) % 2).sum() == 0


def test_model_is_independent_of_head_vocabulary_size(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(word_classes, "_TOKENS_PER_BLOCK", 1000)
    monkeypatch.setattr(word_classes, "_CELLS_AT_ONCE", 5000)
    monkeypatch.setattr(sparse_counts, "_CELLS_AT_ONCE", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        ("y" * 100 + " ") * 30,
        *(generate_text(seed, 150) for seed in range(50)),
    ]
    train_df = documents(spark, enumerate(texts))
    eval_df = documents(spark, enumerate([*texts, generate_text(99, 500)]))
    settings = ModelSettings(classes=6, exchange_steps=3, min_count=3)
    baseline_model = fit_class_model(train_df, settings)
    expected = score_texts(eval_df, baseline_model)
    for head_words in (0, 25):
        fit_class_model(train_df, replace(settings, head_words=head_words)).save(
            f"{tmp_path}/model"
        )
        model = ClassModel.load(spark, f"{tmp_path}/model")
        assert (
            model.head.placed + model.vocabulary.dropna().count()
            == model.vocabulary.where("n >= 3").count()
        )
        assert np.array_equal(model.ngrams, baseline_model.ngrams)
        assert_rows_equal(score_texts(eval_df, model), expected)


def test_scores_match_reference_on_edge_cases(spark, as_if_large):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(20)),
        "y" * 100 + " z",
        generate_text(30, 60_000),
    ]
    settings = ModelSettings(
        order=2, classes=5, exchange_steps=2, head_words=25, emission_prior=0.3
    )
    model = fit_class_model(documents(spark, enumerate(train_texts)), settings)
    rows = [
        *enumerate(train_texts),
        (3, "one"),
        (3, "never SEEN"),
        (None, generate_text(99, 100)),
    ]
    classes = get_word_classes(
        model,
        sorted({word for _, text in rows for word in words(lowercase_ascii(text))}),
    )
    train_tokens = [token for text in train_texts for token in tokens(text)]
    token_counts = Counter(train_tokens)
    class_counts = Counter(classes[token] for token in train_tokens)
    bigram_counts = Counter(
        (classes[a], classes[b])
        for a, b in zip([END_TOKEN, *train_tokens], train_tokens)
    )
    class_vocab_sizes = Counter(classes[token] for token in token_counts)

    def log_probability(prev_token: str, token: str) -> float:
        prev_class = classes[prev_token]
        token_class = classes[token]
        transition = (
            bigram_counts[prev_class, token_class]
            + 1000 * (class_counts[token_class] + 1) / (len(train_tokens) + 5)
        ) / (class_counts[prev_class] + 1000)
        emission = (token_counts[token] + 0.3) / (
            class_counts[token_class] + 0.3 * (class_vocab_sizes[token_class] + 1)
        )
        return math.log10(transition * (1 if token == END_TOKEN else emission))

    expected = [
        (
            i,
            *reference_unigram_stats(text, token_counts, len(train_tokens)),
            sum(map(log_probability, [END_TOKEN, *tokens(text)], tokens(text))),
        )
        for i, text in rows
    ]
    assert_rows_equal(
        score_texts(documents(spark, rows), model).drop("perplexity"), expected
    )


def test_save_and_load_preserves_scores_on_unseen_texts(spark, tmp_path):
    settings = ModelSettings(
        classes=4, exchange_steps=1, head_words=25, emission_prior=0.3
    )
    model = fit_class_model(
        documents(spark, [(seed, generate_text(seed, 300)) for seed in range(10)]),
        settings,
    )
    with pytest.raises(FileNotFoundError):
        ClassModel.load(spark, f"{tmp_path}/model")
    model.save(f"{tmp_path}/model")
    unseen = documents(spark, enumerate([*EDGE_CASE_TEXTS, generate_text(99, 500)]))
    assert_rows_equal(
        score_texts(unseen, ClassModel.load(spark, f"{tmp_path}/model")),
        score_texts(unseen, model),
    )


def test_fit_and_score_handle_empty_corpus(spark):
    model = fit_class_model(
        documents(spark, []), ModelSettings(classes=10, exchange_steps=1)
    )
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, -3.0, 10.0)]
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_encoded_texts_use_under_two_bytes_per_token(spark, monkeypatch):
    encoded_bytes = {}
    with_revisions = language_model._with_revisions

    def record_encoded_size(encoded_df, positions, code):
        [(encoded_bytes[code],)] = encoded_df.selectExpr("sum(length(codes))").collect()
        return with_revisions(encoded_df, positions, code)

    monkeypatch.setattr(language_model, "_with_revisions", record_encoded_size)
    ranks = np.random.default_rng(0).zipf(1.3, (200, 300))
    docs = documents(
        spark,
        [(i, " ".join(f"w{rank}" for rank in row)) for i, row in enumerate(ranks)],
    )
    model = fit_class_model(docs, ModelSettings(exchange_steps=1, head_words=50))
    assert model.tokens == 200 * 301
    assert (
        encoded_bytes["unit"] < 2 * model.tokens
        and encoded_bytes["class"] < model.tokens
    )


def test_training_does_not_shuffle_texts_or_final_vocabulary(
    spark, as_if_large, monkeypatch, capsys
):
    shuffled_columns = {}
    with_revisions = language_model._with_revisions

    def get_shuffled_columns(df) -> list[str]:
        capsys.readouterr()
        df.explain("formatted")
        return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)

    def record_shuffled_columns(encoded_df, positions, code):
        shuffled_columns[code] = get_shuffled_columns(
            with_revisions(encoded_df, positions, code)
        )
        return with_revisions(encoded_df, positions, code)

    monkeypatch.setattr(language_model, "_with_revisions", record_shuffled_columns)
    monkeypatch.setattr(language_model, "_ROWS_PER_LOT", 2)
    monkeypatch.setattr(language_model, "MAX_BUCKETS", 3)
    texts = [generate_text(seed, 300) for seed in range(40)]
    initial_tables = spark.catalog.listTables()
    settings = ModelSettings(classes=4, exchange_steps=0, min_count=3, head_words=25)
    model = fit_class_model(documents(spark, enumerate(texts)), settings)
    assert shuffled_columns["unit"] and shuffled_columns["class"]
    assert not any(
        "codes#" in columns
        for columns in shuffled_columns["unit"] + shuffled_columns["class"]
    )
    assert all("unit#" in columns for columns in get_shuffled_columns(model.vocabulary))
    counts = Counter(word for text in texts for word in words(lowercase_ascii(text)))
    assert sorted(
        (word.decode(), n) for word, n, _ in model.vocabulary.collect()
    ) == sorted(counts.items())
    assert (
        model.tokens == counts.total() + len(texts)
        and spark.catalog.listTables() == initial_tables
    )
