"""Jobs that parse URLs and extract features from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from lurewatch.functions.labels import is_known_label, label_from_word
from lurewatch.functions.urls import (
    ENGINEERED_FEATURES,
    URL_FEATURES,
    URL_PARTS,
    with_engineered_features,
    with_url_features,
    with_url_parts,
)
from lurewatch.inputs import load_labelled_source
from lurewatch.operators.correlation import (
    label_correlations,
    flag_redundant_features,
    drop_label_pairs,
)
from lurewatch.operators.pearson import pearson
from lurewatch.sources.parallelism import spread
from lurewatch.sources.storage import checkpoint
from lurewatch.sources.tables import read_table

CHARACTER_FEATURES = (
    "url_length num_dots num_hyphens num_underscores num_slashes at_symbol_count percent_encoding num_digits "
    "double_slash_count has_www entropy digit_ratio vowel_ratio special_char_ratio"
).split()
HOST_FEATURES = (
    "domain_length has_https has_ip has_port subdomain_count domain_has_digits suspicious_tld has_shortener"
).split()
PATH_FEATURES = (
    "path_length query_length num_params path_depth has_extension suspicious_extension suspicious_words"
).split()


def _read_labelled_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "labelled_urls"))


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each labelled URL, including malformed ones, into scheme, domain, path and query."""
    return with_url_parts(_read_labelled_urls(spark, data_dir)).select(
        "url_id", *URL_PARTS
    )


def url_character_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, character counts, character ratios and entropy of each labelled URL."""
    return with_url_features(_read_labelled_urls(spark, data_dir)).select(
        "url_id", *CHARACTER_FEATURES
    )


def url_host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scheme and host risk indicators from each labelled URL."""
    return with_url_features(_read_labelled_urls(spark, data_dir)).select(
        "url_id", *HOST_FEATURES
    )


def url_path_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract path and query features from each labelled URL and count its suspicious keywords."""
    return with_url_features(_read_labelled_urls(spark, data_dir)).select(
        "url_id", *PATH_FEATURES
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each URL's category to a 0/1 label and flag whether the category was recognised."""
    category = col("category")
    return read_table(spark, data_dir, "labelled_urls").select(
        "url_id",
        label_from_word(category).alias("label"),
        is_known_label(category).alias("recognized"),
    )


def url_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table from the labelled URLs, with all 29 URL features and a binary label."""
    urls_df = spread(load_labelled_source(spark, data_dir, "labelled_urls"))
    return with_url_features(urls_df.select("url_id", "url", "label"))


def url_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests and derive five ratios and three size buckets from each request's URL."""
    requests_df = (
        read_table(spark, data_dir, "url_requests")
        .select("request_id", "url")
        .distinct()
    )
    return with_engineered_features(with_url_features(requests_df)).select(
        "request_id", *ENGINEERED_FEATURES
    )


def url_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag URL features that are highly correlated with an earlier one, and report each feature's label correlation."""
    features_df = with_engineered_features(url_feature_table(spark, data_dir))
    correlation_df = checkpoint(
        pearson(features_df, [*URL_FEATURES, *ENGINEERED_FEATURES, "label"])
    )
    return flag_redundant_features(drop_label_pairs(correlation_df)).join(
        broadcast(label_correlations(correlation_df)), "feature"
    )
