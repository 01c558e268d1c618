"""Small, fully synthetic versions of all input tables, consisting mostly of edge cases."""

import math
import random
from datetime import datetime
from pathlib import Path

from lurewatch.sources.tables import CHECKS, MEASURES
from tests.support import add_file

EDGE_CASE_URLS = [
    None,
    "",
    " \t\n",
    "\N{NO-BREAK SPACE} https://padded.example/login\N{IDEOGRAPHIC SPACE}",
    "www.no-scheme.example/p",
    "HTTP://UPPER.EXAMPLE:80/SETUP.EXE",
    "https://plain.example/",
    "https://user:secret@host.example:8443/secure",
    "http://192.0.2.1/a",
    "http://192.0.2.1:81/a",
    "http://999.0.2.\N{ARABIC-INDIC DIGIT SEVEN}",
    "http://[2001:db8::1]:80/x",
    "http://[2001:db8::1/login",
    "http://host]/x",
    "//host.example/p",
    "mailto:x@y.example;a",
    "http://h.example?q=1",
    "http://h.example#f?not=query",
    "a;b",
    "ftp://h.example/a;v=1/c.zip;type=i;x",
    "gopher://h.example/c.zip;type=i",
    "http://h.example/a b|c",
    "a//b///c",
    "http://h.example/%20?a&&b",
    "http://ta\tb.exa\nmple/lo\rgin",
    "http://tablet.com.example.tk",
    "1http://digit-first.example",
    "host.example:8080/path",
    "http://\N{CYRILLIC CAPITAL LETTER A}.example/\N{LOCK}\N{MATHEMATICAL BOLD SMALL A}e\N{COMBINING ACUTE ACCENT}",
    "zzzz",
    "abcd",
    "abcdefghijklmnop" * 3,
    "https://long.example/" + "segment/" * 750,
]

EDGE_CASE_CSV_TEXTS = [
    None,
    "",
    "\r\n\n",
    "\N{BYTE ORDER MARK}",
    "\N{BYTE ORDER MARK}label,x\r\n\r\n1,2\r\n0,3",
    "only,a,header\n",
    'a,b\n1,"never closed\n2,3\n',
    '"',
    "a,b\n1,2,\n",
    "a;b\n1;2\n",
    'Link,"two\nlines","say ""hi"""\nx,"1,5"tail,in"side\n"",\\,"a\r\n\r\nb"\n',
    "a\rb,c\n1\r,2\n \n",
    " Class ,RESULT,label,Site,url\n,1,0,a,b\nNone,x,1\n2\n",
    "n,label\n+4,0\n.5,1\n7.,\n007,1\n1e3,0\n1e999,\n-Infinity,\n0x10,\n1d,\n1_000,\nTrue,\nfalse,\n-0,\nNAN,\n",
    "CLASS_LABEL,label,verified\n1.9,0,no\n-1.9,0,no\n3e10,7,no\n,,no\n,, no\n2147483647.5\n-2147483649\n",
    "target\n0\n-0\n0.0\n",
    "phishing\n1\n2\n3\n4\n",
    "note,mark\n" + ",unknown\n" * 3 + "x, \n" * 10 + "WWW.late.example,Spam\n",
    "many,few\n" + "".join(f"k{i},k{i % 50}\n" for i in range(51)) + ",\n",
    "url,source\nhttp://a.example,feed\n",
    ",\n1,2\n",
]


def _make_scans(rng: random.Random) -> list[dict]:
    months = [1, 2, 2, 3, 5, None]
    rows = []
    for scan_id in range(90):
        month = months[scan_id % len(months)]
        row = {
            measure: rng.choice([None, 0, 0, 1, 1, 2, -1, 10, 30])
            for measure in MEASURES
        }
        row |= {
            "scan_id": scan_id - 5,
            "scanned_at": month and datetime(2025, month, 1),
            "class_label": rng.choice([0, 1, 1, None, 7]),
            "urllength": rng.choice([2**31 - 1, -(2**31), 5000, 5001]),
            "numhash": None,
            "atsymbol": 3,
            "nohttps": rng.randrange(2) if month == 5 else None,
            "numdash": 4 if month in (1, 2) else rng.randrange(3, 6),
            "pctexthyperlinks": rng.choice(
                [math.nan, math.inf, -math.inf, -0.0, 0.0, 0.35, rng.random()]
            ),
            "pctextresourceurls": rng.random(),
        }
        rows.append(row)
    null_features_row = {
        "scan_id": 100,
        "scanned_at": datetime(2025, 7, 31, 23, 59, 59),
    }
    return [*rows, null_features_row, {"scan_id": 101} | dict.fromkeys(MEASURES[:5], 0)]


def _make_leaf_node(cover: int, value: float) -> dict:
    return {"cover": cover, "impurity": 0.1, "leaf_value": value}


def _make_split_node(
    feature: str,
    threshold: float,
    left: int,
    right: int,
    cover: int,
    impurity: float = 0.5,
) -> dict:
    children = {"left_node": left, "right_node": right}
    return {
        "feature": feature,
        "threshold": threshold,
        **children,
        "cover": cover,
        "impurity": impurity,
    }


def _make_models() -> tuple[list[dict], list[dict]]:
    repeated_feature_tree = [
        _make_split_node("sfh", 0.5, 2, 1, 100),
        _make_leaf_node(30, 0.9),
        _make_split_node("port", 0.0, 3, 6, 70, 0.4),
        _make_split_node("sfh", -0.5, 4, 5, 45, 0.3),
        _make_leaf_node(5, 0.05),
        _make_leaf_node(40, 0.6),
        _make_leaf_node(25, 0.3),
    ]
    no_gain_tree = [
        _make_split_node("iframe", 0.5, 1, 2, 8, 0.05),
        _make_leaf_node(4, 0.2),
        _make_leaf_node(4, 0.7),
    ]
    lr_terms = [
        {"feature": f, "center": 0.0, "spread": 2.0, "weight": w}
        for f, w in [("sfh", -1.5), ("port", 1.5)]
    ]
    nb_terms = [
        {
            "feature": "sfh",
            "center": 0.1,
            "spread": 0.9,
            "mean0": -0.3,
            "var0": 1.1,
            "mean1": 0.4,
            "var1": 0.6,
        }
    ]
    specs = [
        (1, "Naive Bayes", "SUCCESS", nb_terms, []),
        (1, "Decision Tree", "SUCCESS", [], [[_make_leaf_node(9, 0.25)]]),
        (
            1,
            "Random Forest",
            "SUCCESS",
            [],
            [repeated_feature_tree, [_make_leaf_node(3, 0.45)], no_gain_tree],
        ),
        (1, "Gradient Boosting", "SUCCESS", [], [repeated_feature_tree, no_gain_tree]),
        (1, "Logistic Regression", "SUCCESS", lr_terms, []),
        (2, "Random Forest", "FAILED", [], []),
    ]
    models, trees = [], []
    for model_id, (run_id, name, status, terms, nodes) in enumerate(specs):
        cv_scores = [None, [], [0.5, 0.75]][model_id % 3]
        metadata = {
            "model_id": model_id,
            "run_id": run_id,
            "model_name": name,
            "status": status,
        }
        models.append(
            metadata
            | {
                "training_seconds": 1.5,
                "fold_scores": cv_scores,
                "intercept": -0.7,
                "terms": terms,
            }
        )
        trees += [
            {"tree_id": 10 * model_id + i, "model_id": model_id, "nodes": tree}
            for i, tree in enumerate(nodes)
        ]
    return models, trees


def _scores(rng: random.Random) -> list[dict]:
    probabilities = {
        0: [0.0, 1.0, 0.5],
        1: [None],
        2: [None, 0.1, 0.9],
        3: [0.3],
        5: [0.2, 0.8],
        99: [0.2, 0.8],
    }
    rows = [
        {
            "sample_id": sample_id,
            "model_id": model_id,
            "label": 1 if model_id == 3 else rng.choice([0, 1, None]),
            "prediction": 0 if model_id == 3 else rng.randrange(2),
            "p1": rng.choice(choices),
        }
        for model_id, choices in probabilities.items()
        for sample_id in range(12)
    ]
    return rows + rows[::3]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    timestamps = [datetime(2025, month, 1) for month in (1, 3)]
    raw_dates = [
        None,
        "",
        "2025-06-30T23:59",
        "2025-06-24",
        "2025-06-23",
        "2025-07-01",
        "2025-02-30",
        "2025-6-30T1",
    ]
    raw_dates += [
        " 2025-06-30",
        "0000-01-01",
        "1970-01-01",
        "2025-06-3",
        "2025-06-29+14:00",
        "2024-02-29x",
    ]
    raw_labels = [
        "0",
        "1",
        "0",
        "1",
        "1",
        None,
        "",
        " 1",
        "1.0",
        "-2",
        "1\n",
        "1234567890",
        "+1",
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": rng.choice(timestamps),
            "url": url,
            "cert_age": rng.choice([None, -1, 29, 30]),
        }
        for i, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    models, trees = _make_models()
    return {
        "page_scans": _make_scans(rng),
        "site_checks": [
            {name: rng.choice([-1, 0, 1, 1, None]) for name in (*CHECKS, "result")}
            | {
                "check_id": i,
                "redirect": None,
                "iframe": 1,
                "favicon": rng.choice([5, -9]),
            }
            for i in range(40)
        ],
        "reported_urls": [
            {
                "phish_id": i // 2,
                "url": url,
                "verified": rng.choice([None, "nan", ""]),
                "target": rng.choice(EDGE_CASE_URLS),
            }
            for i, url in enumerate(
                [*EDGE_CASE_URLS, "\N{FULLWIDTH DIGIT SEVEN}", "\N{LOCK}"]
            )
        ]
        * 2,
        "labelled_urls": [
            {
                "url_id": i,
                "url": url,
                "category": rng.choice(
                    ["phishing", "True", "-1", " bad", "Spam", "", None]
                ),
            }
            for i, url in enumerate(EDGE_CASE_URLS)
        ],
        "upload_files": [
            {
                "upload_id": i,
                "workspace_id": i % 3,
                "folder": rng.choice(["data/raw", "data", ".", "Data"][i % 3 :]),
                "file_name": rng.choice(["a.csv", "A.csv", "a.CSV"]),
                "uploaded_at": rng.choice(timestamps),
                "csv_text": text,
            }
            for i, text in enumerate(EDGE_CASE_CSV_TEXTS)
        ],
        "url_requests": requests + requests[::2],
        "threat_lookups": [
            {
                "url": rng.choice(EDGE_CASE_URLS[1:20]),
                "checked_at": rng.choice(timestamps),
                "http_status": rng.choice([200, 200, 500, None]),
                "in_database": rng.choice([True, True, False, None]),
                "valid": rng.choice([True, True, None]),
            }
            for _ in range(60)
        ],
        "feedback_log": [
            {
                "line_no": i,
                "logged_at": rng.choice(raw_dates),
                "url": rng.choice(EDGE_CASE_URLS[:5]),
                "prediction": rng.choice(raw_labels),
                "user_label": rng.choice(raw_labels),
            }
            for i in range(300)
        ],
        "model_scores": _scores(rng),
        "saved_models": models,
        "saved_trees": trees,
        "feature_groups": [
            {"group_name": group, "feature": feature}
            for group, feature in [
                ("a", "sfh"),
                ("a", "port"),
                ("b", "sfh"),
                ("b", "SFH"),
                ("none", "unheard_of"),
            ]
        ],
    }


def write_tables(data_dir: Path) -> None:
    """Write each table as two files."""
    for name, rows in tables().items():
        add_file(data_dir, name, rows[::2])
        add_file(data_dir, name, rows[1::2])
