"""Map the differently named columns of several sources to one set of canonical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lurewatch.functions.expressions import finite_columns, quoted, with_expressions
from lurewatch.operators.cleaning import (
    cap_outliers,
    binarize_flags,
    has_nonzero_feature,
)
from lurewatch.sources.storage import stage

# Canonical features in output order, each mapped to its space-separated source column aliases.
SYNONYMS = {
    "url_length": "urllength",
    "domain_length": "hostnamelength",
    "path_length": "pathlength",
    "query_length": "querylength",
    "num_dots": "numdots",
    "subdomain_level": "subdomainlevel subdomain_count having_sub_domain",
    "num_hyphens": "numdash numdashinhostname",
    "num_underscores": "numunderscore",
    "num_slashes": "pathlevel",
    "at_symbol": "atsymbol having_at_symbol",
    "tilde_symbol": "tildesymbol",
    "num_percent": "numpercent",
    "num_ampersand": "numampersand",
    "num_hash": "numhash",
    "double_slash": "doubleslashinpath double_slash_redirecting",
    "has_https": "nohttps https_token",
    "has_ip": "ipaddress having_ip_address",
    "has_port": "port",
    "ssl_state": "sslfinal_state",
    "suspicious_words": "numsensitivewords",
    "numeric_chars": "numnumericchars",
    "random_string": "randomstring",
    "embedded_brand": "embeddedbrandname",
    "external_links": "pctexthyperlinks",
    "external_resources": "pctextresourceurls pctextresourceurlsrt",
    "external_favicon": "extfavicon favicon",
    "insecure_forms": "insecureforms",
    "form_action": "relativeformaction extformaction abnormalformaction abnormalextformactionr",
    "submit_to_email": "submitinfotoemail submitting_to_email",
    "iframe": "iframeorframe",
    "popup_window": "popupwindow",
    "right_click_disabled": "rightclickdisabled rightclick",
    "missing_title": "missingtitle",
    "domain_registration_length": "",
    "age_of_domain": "",
    "dns_record": "dnsrecord",
    "web_traffic": "",
    "page_rank": "",
    "google_index": "",
    "links_pointing": "links_pointing_to_page",
    "shortening_service": "shortining_service",
    "prefix_suffix": "",
    "abnormal_url": "",
    "redirect": "",
    "on_mouseover": "",
    "statistical_report": "",
    "num_query_components": "numquerycomponents num_params",
    "request_url": "",
    "url_of_anchor": "",
    "links_in_tags": "",
    "sfh": "",
    "entropy": "",
    "digit_ratio": "",
    "special_char_ratio": "",
    "length_entropy_ratio": "",
    "suspicious_ratio": "",
    "complexity_score": "",
}
CANONICAL_FEATURES = tuple(SYNONYMS)

# SQL templates for source columns that are encoded differently from their canonical feature.
_RECODINGS = {
    "nohttps": "1 - {}",
    "having_ip_address": "double({} = 1)",
    "having_at_symbol": "double({} = 1)",
    "having_sub_domain": "double({} = 1)",
    "port": "double({} != 0)",
}

# Canonical features that hold binary flags.
FLAGS = (
    "has_https has_ip has_port at_symbol tilde_symbol random_string embedded_brand insecure_forms "
    "submit_to_email iframe popup_window right_click_disabled missing_title"
).split()

# SQL expressions for scores derived from groups of canonical features.
COMPOSITE_SCORES = {
    "url_complexity": "num_dots + num_hyphens + num_underscores + num_slashes + at_symbol",
    "security_risk_score": "has_ip + (1 - has_https) + has_port + shortening_service + suspicious_words",
    "domain_trust_score": "(age_of_domain + dns_record + web_traffic + page_rank + google_index) / 5",
    "content_risk_score": "(external_links + external_resources + submit_to_email + iframe + popup_window) / 5",
    "path_to_url_ratio": "try_divide(path_length, url_length + 1)",
    "query_to_url_ratio": "try_divide(query_length, url_length + 1)",
    "domain_to_url_ratio": "try_divide(domain_length, url_length + 1)",
}


def _merge_inputs_sql(feature: str, inputs: list[str]) -> str:
    """Build SQL that takes the greatest input for ``num_`` and ``has_`` features, or else the first nonzero input."""
    if len(inputs) < 2:
        return inputs[0] if inputs else "0D"
    if feature.startswith(("has_", "num_")):
        return f"greatest({', '.join(inputs)})"
    return f"coalesce({', '.join(f'nullif({value}, 0)' for value in inputs)}, 0D)"


def to_canonical(df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Return ``passthrough`` and the ``CANONICAL_FEATURES``. Missing values and features with no source become 0."""
    source_cols = [name for name in df.columns if name not in passthrough]
    inputs = {
        name.lower(): _RECODINGS.get(name.lower(), "{}").format(
            f"coalesce({value}, 0D)"
        )
        for name, value in zip(source_cols, finite_columns(df, source_cols))
    }
    feature_exprs = [
        f"{_merge_inputs_sql(feature, [inputs[n] for n in (*synonyms.split(), feature) if n in inputs])} AS {feature}"
        for feature, synonyms in SYNONYMS.items()
    ]
    return df.selectExpr(*map(quoted, passthrough), *feature_exprs)


def with_composite_scores(df: DataFrame) -> DataFrame:
    return with_expressions(df, COMPOSITE_SCORES)


def clean_canonical(df: DataFrame, cap_sparse: bool = False) -> DataFrame:
    """Drop rows with no nonzero canonical feature, cap outliers, binarize flags and add the composite scores."""
    # Materialize the predicate as a column so that later passes need not read every feature to re-evaluate it.
    staged_df = stage(
        df.withColumn("_has_value", has_nonzero_feature(df, CANONICAL_FEATURES)),
        "canonical",
    )
    cleaned_df = staged_df.filter("_has_value").drop("_has_value")
    cleaned_df = cap_outliers(cleaned_df, CANONICAL_FEATURES, cap_sparse)
    return with_composite_scores(binarize_flags(cleaned_df, FLAGS))
