"""Tests for licence detection across common formatting variants. Holders and years are fictitious."""

import random
import re
import textwrap
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.checks import assert_table, configured, rows_of
from tests.llm.corpus import NO_BROADCAST_CONF, TEXT_SCHEMA, create_test_df
from waymeter.llm import licenses
from waymeter.llm.license_texts import MIT, ALL_RIGHTS_RESERVED_ID, iter_builtin_texts

SAMPLE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
}

# Licence texts installed by Debian and its derivatives, keyed by file name.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def collect_license_matches(spark, texts, catalog=None):
    matches = [set() for _ in texts]
    for row in rows_of(
        licenses.find_licenses(
            create_test_df(spark, TEXT_SCHEMA, enumerate(texts)), catalog
        )
    ):
        matches[row["id"]].add((row["license"], row["scope"], row["position"]))
    return matches


def test_full_text_matches_formatting_variants_but_not_altered_terms(spark):
    variants = [
        f"The MIT License (MIT)\n\nCopyright (c) 2019-2024 Ada Example\n© Another\n\n{MIT}\n",
        f"Copyright The Example Authors\n{MIT.upper()}".replace("\n", "\r\n"),
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        MIT.replace("HOLDERS", "OWNERS"),
        *(textwrap.fill(MIT, width) for width in range(20, 90)),
    ]
    altered = [
        MIT.replace("sell copies", "rent copies"),
        MIT + " The Software shall be used for good.",
        MIT[:-20],
        "This is not released under the MIT License.",
        "MIT",
        "Copyright 2020 Ada Example",
        "?!",
        "",
        None,
    ]
    matches = collect_license_matches(spark, variants + altered)
    assert all(("MIT", "document", 1) in hits for hits in matches[: len(variants)])
    assert not any(matches[len(variants) :])


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="the published licence texts are not installed",
)
def test_long_licenses_match_with_or_without_appendix(spark):
    cases = []
    for file_name, license_id in LONG_LICENSES.items():
        text = (SYSTEM_LICENSES_DIR / file_name).read_text()
        match = {(license_id, "document", 1)}
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        filled_in = text.replace("[yyyy] [name of copyright owner]", "2024 Ada Example")
        commented = textwrap.indent(filled_in.replace("License", "Licence"), "# ")
        cases += [(text, match), (terms, match), (commented, match)]
        cases += [(re.sub("(?i) not ", " ", text, count=1), set())]
    texts, expected = zip(*cases)
    doc_matches = [
        {hit for hit in hits if hit[1] == "document"}
        for hits in collect_license_matches(spark, texts)
    ]
    assert doc_matches == list(expected)


def plain_canonical(line):
    """Return the canonical form of a line. Copyright lines are only recognised if they include a year."""
    stripped = line.lower().lstrip(" */#")
    if stripped.startswith("copyright 20"):
        return ""
    canonical = "".join(
        filter(str.isalnum, re.sub(r"^\d\. ", "", stripped).replace("&", "and"))
    )
    for variant, standard in licenses.EQUIVALENT_SPELLINGS.items():
        canonical = canonical.replace(variant, standard)
    return canonical


def test_find_licenses_matches_reference(spark):
    rng = random.Random(0)
    builtin_texts = list(iter_builtin_texts())
    lookup = {
        "".join(map(plain_canonical, text.split("\n"))): name
        for name, _, text in builtin_texts
    }
    pools = [
        [text for *_, text in builtin_texts if ("\n" in text) == multiline]
        for multiline in (False, True)
    ]
    pools.append(["Copyright 2020 Ada Example", "some other words", "", "* * *"])
    transforms = [
        str,
        str.upper,
        lambda text: textwrap.indent(text, "# "),
        lambda text: text[:-9],
    ]
    transforms.append(
        lambda text: text.replace("icens", "icenc").replace(" and ", " & ")
    )

    def generate_passage():
        return rng.choice(transforms)(
            rng.choice(rng.choice(pools))
        ) + "\n" * rng.randint(1, 3)

    texts = ["".join(generate_passage() for _ in range(1 + n % 3)) for n in range(300)]
    expected = []
    for text in texts:
        lines = text.split("\n")
        blocks = (
            "".join(map(plain_canonical, block)) for _, block in groupby(lines, bool)
        )
        units = {
            "line": list(map(plain_canonical, lines)),
            "paragraph": list(filter(None, blocks)),
        }
        units["document"] = ["".join(units["line"])]
        candidates = (
            (unit, scope, n)
            for scope in units
            for n, unit in enumerate(units[scope], 1)
        )
        expected.append(
            {
                (lookup[unit], scope, n)
                for unit, scope, n in candidates
                if unit in lookup
            }
        )
    assert (
        100 < sum(map(bool, expected)) < 290
        and collect_license_matches(spark, texts) == expected
    )


def test_finds_notices_after_copyright_sentence(spark):
    cases = {
        "Copyright 2020 Ada. Licensed under CC BY-NC 4.0.": {
            ("CC-BY-NC-4.0", "sentence", 2)
        },
        "Copyright 2020 Ada. All rights reserved.": {
            (ALL_RIGHTS_RESERVED_ID, "sentence", 2)
        },
        "text\n// © 2020 A. B. Example, all rights reserved; released under the GPL v. 3\r\ntext": {
            (ALL_RIGHTS_RESERVED_ID, "sentence", 4),
            ("GPL-3.0", "sentence", 5),
        },
        "Copyright 2020 Ada. Not licensed under CC BY-NC 4.0.": set(),
    }
    assert collect_license_matches(spark, list(cases)) == list(cases.values())


def test_matching_ignores_copyright_holder_name(spark):
    bsd = next(
        text
        for name, _, text in iter_builtin_texts()
        if name == "BSD-3-Clause" and "\n" in text
    )
    named_bsd = bsd.replace("the copyright holder", "Example\nUniversity, Inc.")
    named_bsd = re.sub("THE COPYRIGHT HOLDERS?", "ADA EXAMPLE", named_bsd)
    texts = [
        named_bsd,
        MIT.replace("THE AUTHORS", "ADA"),
        named_bsd.replace("may be used", "must be used"),
    ]
    doc_matches = [
        {hit[0] for hit in hits if hit[1] == "document"}
        for hits in collect_license_matches(spark, texts)
    ]
    assert doc_matches == [{"BSD-3-Clause"}, {"MIT"}, set()]


def test_reports_scope_and_position_of_headers_and_notices(spark):
    comment = textwrap.indent(
        f"Copyright 2021 Example Ltd\n\n{MIT}", " * ", lambda line: True
    )
    texts = [
        f"#include <stdio.h>\n\n/*\n{comment}\n */\n\nint main() {{}}",
        "some words\n" * 200_000
        + "\n// SPDX-License-Identifier: GPL-2.0-or-later\nmore words",
    ]
    with configured(spark, NO_BROADCAST_CONF):
        matches = collect_license_matches(spark, texts)
    assert matches == [{("MIT", "paragraph", 2)}, {("GPL-2.0", "line", 200_002)}]


def test_most_restrictive_grant_determines_category(spark):
    input_rows = [
        (1, "All rights reserved.\nReleased under the MIT licence"),
        (2, "License: Apache 2.0\nLicensed under CC BY-NC-SA 4.0"),
        (2, "License: Apache 2.0\nLicensed under CC BY-NC-SA 4.0"),
        (None, "ALL RIGHTS RESERVED"),
        (3, None),
    ]
    rows = rows_of(
        licenses.classify_documents(create_test_df(spark, TEXT_SCHEMA, input_rows))
    )
    assert len(rows) == len(input_rows)
    assert {row["id"]: (row["licenses"], row["category"]) for row in rows} == {
        1: ([ALL_RIGHTS_RESERVED_ID, "MIT"], "permissive"),
        2: (["Apache-2.0", "CC-BY-NC-SA-4.0"], "restricted"),
        None: ([ALL_RIGHTS_RESERVED_ID], "reserved"),
        3: ([], None),
    }


def test_each_builtin_digest_maps_to_one_license(spark):
    by_digest = licenses.load_builtin_catalog(spark).groupBy("digest")
    assert (
        by_digest.agg(F.count_distinct("license").alias("n")).filter("n > 1").isEmpty()
    )


def test_reads_custom_catalog_from_files(spark, tmp_path):
    (tmp_path / "copyleft").mkdir()
    for name in ("Own 1.0+", "Twin"):
        (tmp_path / f"copyleft/{name}.txt").write_text(
            "1. Share alike.\n2. Recognise the authors."
        )
    catalog = licenses.read_catalog(spark, str(tmp_path))
    (matches,) = collect_license_matches(
        spark, ["* share alike\n\n(b) recognize the authors"], catalog
    )
    assert matches == {("Own 1.0+", "document", 1), ("Twin", "document", 1)}
    assert (
        rows_of(
            licenses.classify_documents(create_test_df(spark, TEXT_SCHEMA, []), catalog)
        )
        == []
    )


def test_finds_notices_in_sample_data(spark, data_dir):
    expected = {}
    for row in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist():
        notices = SAMPLE_NOTICES.keys() & row["text"].split("\n")
        expected[row["doc_id"]] = {"licenses": sorted(map(SAMPLE_NOTICES.get, notices))}
    assert sum(bool(row["licenses"]) for row in expected.values()) > 10
    assert_table(
        licenses.document_licenses(spark, str(data_dir / "sf0.01")), "doc_id", expected
    )
