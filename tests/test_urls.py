import math
import random
from collections import Counter
from urllib.parse import urlparse

from lurewatch.functions.urls import (
    URL_FEATURES,
    URL_PARTS,
    with_url_features,
    with_url_parts,
)
from tests.awkward import EDGE_CASE_URLS
from tests.support import assert_rows_equal, make_df


def generate_random_urls(count: int) -> list[str]:
    rng = random.Random(1)
    tokens = [
        "http",
        "HTTPS",
        "tel",
        "x",
        ":",
        "//",
        "/",
        "?",
        "#",
        ";",
        ".",
        "@",
        "&",
        "\t",
        "1",
        "é",
        "\N{LOCK}",
    ]
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randrange(1, 12))).strip()
            for _ in range(count)
        }
        - {""}
    )


def test_url_parts_match_urlparse(spark):
    urls = generate_random_urls(3000) + [
        url.strip()
        for url in EDGE_CASE_URLS
        if url and url.strip() and not set(url) & set("[]")
    ]
    expected = [
        (url, True, p.scheme, p.netloc.lower(), p.path, p.query)
        for url, p in zip(urls, map(urlparse, urls))
    ]
    assert_rows_equal(
        with_url_parts(make_df(spark, url=urls)).select("url", *URL_PARTS), expected
    )


def test_entropy_counts_code_points(spark):
    urls = generate_random_urls(500)
    expected = [
        (
            url,
            sum(n / len(url) * math.log2(len(url) / n) for n in Counter(url).values()),
        )
        for url in urls
    ]
    assert_rows_equal(
        with_url_features(make_df(spark, url=urls)).select("url", "entropy"), expected
    )


def test_unparseable_urls_have_all_zero_features(spark):
    features_df = with_url_features(
        make_df(spark, url=[None, "", " \n", "http://[::1/login"])
    ).select(*URL_FEATURES)
    assert all(value == 0 for row in features_df.collect() for value in row)


def test_shorteners_match_substrings_unless_exact_matching_is_enabled(spark):
    links_df = make_df(spark, link=["http://t.co/x", "http://tablet.com.example/x"])
    for exact, expected in [(False, [1, 1]), (True, [1, 0])]:
        rows = (
            with_url_features(links_df, "link", exact_shorteners=exact)
            .orderBy("link")
            .collect()
        )
        assert [row.has_shortener for row in rows] == expected
