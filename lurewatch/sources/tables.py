"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Numeric features extracted from a fetched page, in column order.
MEASURES = tuple("""
    urllength hostnamelength pathlength querylength numdots subdomainlevel numdash numdashinhostname
    numunderscore pathlevel numpercent numampersand numhash numsensitivewords numnumericchars
    numquerycomponents atsymbol tildesymbol doubleslashinpath nohttps ipaddress randomstring
    embeddedbrandname extfavicon insecureforms relativeformaction extformaction abnormalformaction
    submitinfotoemail iframeorframe popupwindow rightclickdisabled missingtitle pctexthyperlinks
    pctextresourceurls pctextresourceurlsrt abnormalextformactionr
    """.split())
_FRACTIONAL_MEASURES = ("pctexthyperlinks", "pctextresourceurls")

# Site check features, each encoded as -1, 0 or 1, in column order.
CHECKS = tuple("""
    having_ip_address having_at_symbol having_sub_domain double_slash_redirecting prefix_suffix
    sslfinal_state domain_registration_length favicon port https_token request_url url_of_anchor
    links_in_tags sfh submitting_to_email abnormal_url redirect on_mouseover rightclick popupwindow
    iframe age_of_domain dnsrecord web_traffic page_rank google_index links_pointing_to_page
    statistical_report shortining_service
    """.split())

_MEASURE_FIELDS = ", ".join(
    f"{m} {'double' if m in _FRACTIONAL_MEASURES else 'int'}" for m in MEASURES
)
_CHECK_FIELDS = ", ".join(f"{check} int" for check in CHECKS)

SCHEMAS = {
    "page_scans": f"scan_id bigint, scanned_at timestamp_ntz, {_MEASURE_FIELDS}, class_label int",
    "site_checks": f"check_id bigint, {_CHECK_FIELDS}, result int",
    "reported_urls": (
        "phish_id bigint, url string, submission_time string, verified string, "
        "verification_time string, target string"
    ),
    "labelled_urls": "url_id bigint, url string, category string",
    "upload_files": (
        "upload_id bigint, workspace_id bigint, folder string, file_name string, "
        "uploaded_at timestamp_ntz, csv_text string"
    ),
    "url_requests": "request_id bigint, requested_at timestamp_ntz, url string, cert_age int",
    "threat_lookups": (
        "url string, checked_at timestamp_ntz, http_status int, in_database boolean, valid boolean"
    ),
    "feedback_log": "line_no bigint, logged_at string, url string, prediction string, user_label string",
    "model_scores": "sample_id bigint, model_id bigint, label int, prediction int, p1 double",
    "saved_models": (
        "model_id bigint, run_id bigint, model_name string, status string, error_text string, "
        "training_seconds double, fold_scores array<double>, intercept double, "
        "terms array<struct<feature string, center double, spread double, weight double, "
        "mean0 double, var0 double, mean1 double, var1 double>>"
    ),
    "saved_trees": (
        "tree_id bigint, model_id bigint, nodes array<struct<feature string, threshold double, "
        "left_node int, right_node int, cover bigint, impurity double, leaf_value double>>"
    ),
    "feature_groups": "group_name string, feature string",
}

# Schemas of the tables in a training run store, in addition to saved_models, saved_trees and model_scores.
RUN_SCHEMAS = {
    "run_features": (
        "run_id bigint, position int, feature string, median double, first string, second string, operation string, "
        "used boolean, mean double, deviation double"
    ),
    "run_importances": "model_id bigint, run_id bigint, model_name string, feature string, importance double",
    "run_results": (
        "model_id bigint, run_id bigint, model_name string, status string, accuracy double, model_rank int, "
        "n_rows bigint, month_start date"
    ),
}

# Source tables for model training.
RAW_SOURCES = ("page_scans", "site_checks", "reported_urls", "labelled_urls")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping the ``run`` partition column of run store tables."""
    return (
        spark.read.schema((SCHEMAS | RUN_SCHEMAS)[name])
        .parquet(table_path(data_dir, name))
        .drop("run")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream that picks up new files."""
    # The file stream source rejects a literal path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
