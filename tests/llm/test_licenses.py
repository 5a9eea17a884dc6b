"""Tests for license detection, checked against known notices and a brute-force scan of all window-template pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder
from tickerchorus.llm import queries
from tickerchorus.llm.licenses import (
    NOTICES,
    ScanSettings,
    minhash,
    scan,
    scan_licenses,
)

LICENSE_NOTICE_CASES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


def test_report_matches_known_notices(spark):
    rows = load_fixture_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for notice, license_id in LICENSE_NOTICE_CASES.items()
                if notice in text
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.license_notices(spark, get_data_folder("sf0.01")).select(
            "doc_id", "licenses"
        ),
        expected,
    )


def test_distinguishes_similar_notices_at_varying_offsets(spark):
    rows = [
        (n, f"{generate_text(n, n)}\n# {notice.upper()}\n{generate_text(n, n % 5)}")
        for n, (_, notice) in enumerate(NOTICES)
    ]
    matches_df = (
        scan_licenses(create_documents_df(spark, rows))
        .selectExpr("doc_id", "inline(licenses)")
        .drop("end_word")
    )
    assert_same_rows(
        matches_df,
        [(n, license_id, 1.0, n) for n, (license_id, _) in enumerate(NOTICES)],
    )


def test_lsh_retrieval_matches_brute_force(monkeypatch):
    rng, texts = random.Random(1), []
    for n, (_, notice) in enumerate(NOTICES * 2):
        words = notice.split()
        words[rng.choice([0, -1, len(words) // 2])] = "altered"
        texts.append(
            f"{generate_text(n, n % 37)} {' '.join(words)} {generate_text(n, 9)}".encode()
        )
    lsh_results = (
        scan.LicenseScanner(NOTICES, ScanSettings()).scan(pa.array(texts)).to_pylist()
    )

    class BruteForceIndex:
        def __init__(self, templates, bands):
            self.count = len(templates)

        def candidates(self, windows):
            return np.divmod(np.arange(len(windows) * self.count), self.count)

    monkeypatch.setattr(scan, "BandIndex", BruteForceIndex)
    assert (
        lsh_results
        == scan.LicenseScanner(NOTICES, ScanSettings())
        .scan(pa.array(texts))
        .to_pylist()
    )
    assert (
        sum(
            0.8 <= match["containment"] < 1
            for matches in lsh_results
            for match in matches
        )
        > 50
    )


def test_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = minhash.required_band_count(0.2, 1e-6)
    assert (1 - 0.2**2) ** n_bands <= 1e-6 < (1 - 0.2**2) ** (n_bands - 1)


def test_handles_edge_cases_and_never_matches_across_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights",
        "reserved",
        "All",
        "rights reserved",
        f"{generate_text(1, 50_000)} All rights reserved",
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts] * 2).coalesce(1),
        "licenses",
    )
    result_df = scan_licenses(input_df)
    assert result_df.count() == 2 * len(texts)
    trailing_match = ("LicenseRef-All-Rights-Reserved", 1.0, 50_000, 50_003)
    assert_same_rows(result_df.selectExpr("inline(licenses)"), [trailing_match] * 2)
    assert scan.LicenseScanner(NOTICES, ScanSettings()).scan(
        pa.array([b"all", b"rights reserved"])
    ).to_pylist() == [[], []]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(create_documents_df(spark, []), [("MIT", "MIT License")])
