import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from lurewatch.llm.quality import score_quality, url_host, url_section
from lurewatch.llm.quality_features import FEATURES, text_features
from lurewatch.llm.site_priors import with_site_priors
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, words, write_tables
from tests.support import make_df, load, to_pandas


def test_text_features_are_per_document_ratios():
    n_words, features = text_features(
        pa.array(["AB 1, AB 1, AB !\n", *EDGE_CASE_TEXTS])
    )
    expected = [
        6 / 17,
        2 / 17,
        2 / 17,
        1 / 17,
        1 / 17,
        1,
        0,
        1 / 6,
        0,
        2 / 6,
        1 / 6,
        np.log(5) / np.log(8),
    ]
    assert dict(zip(FEATURES, features[:, 0])) == pytest.approx(
        dict(zip(FEATURES, expected))
    )
    assert (
        list(n_words[1:]) == [len(words(text)) for text in EDGE_CASE_TEXTS]
        and ((features >= 0) & (features <= 1)).all()
    )


def test_site_priors_recover_simulated_hyperparameters(spark):
    rng = np.random.default_rng(0)
    host_rates = rng.beta(0.7 * 6, 0.3 * 6, 500).repeat(6)
    paths = np.arange(3000).repeat(rng.integers(1, 40, 3000))
    labels = (
        rng.random(len(paths)) < rng.beta(20 * host_rates, 20 * (1 - host_rates))[paths]
    )
    _, hierarchy = with_site_priors(
        make_df(spark, host=paths // 6, path=paths % 6, good=labels * 1.0), "path"
    )
    assert hierarchy.corpus_rate == pytest.approx(0.7, abs=0.03)
    assert (hierarchy.host_strength, hierarchy.path_strength) == pytest.approx(
        (6, 20), rel=0.2
    )


def test_site_prior_determines_quality_when_text_is_uninformative(spark):
    section_labels = {
        "good.example/a": 1,
        "good.example/b": 1,
        "bad.example/a": 0,
        "bad.example/b": 0,
    }
    section_labels |= {"mixed.example/docs": 1, "mixed.example/spam": 0}
    labelled = [
        *(item for item in section_labels.items() for _ in range(30)),
        ("sparse.example/a", 0),
    ]
    unlabelled = [
        "good.example/a",
        "good.example/new",
        "new.example/a",
        "sparse.example/a",
        "mixed.example/spam",
    ]
    urls = [
        f"https://{section}/page"
        for section in [*(section for section, _ in labelled), *unlabelled]
    ]
    docs = make_df(
        spark,
        doc_id=range(len(urls)),
        url=urls,
        text=[generate_text(0, 50)] * len(urls),
    )
    labels = make_df(
        spark, doc_id=range(len(labelled)), quality=[label for _, label in labelled]
    )
    scores = to_pandas(
        score_quality(docs, labels, url_host(col("url")), url_section(col("url"))),
        "doc_id",
    )[-5:]
    assert (
        scores.text_score.nunique() == 1 and (scores.quality.diff()[1:] < -0.02).all()
    )
    assert list(scores.quality[::2]) == pytest.approx([1, 0.5, 0], abs=0.06)
