"""Licence notices planted in prose are found and named."""

import textwrap

import pytest

from tillroll.llm.licences import fit, scan_licences

PROSE = [f"the river {a} ran past {b} and the old mill in {c} weather" for a in "abcdefgh" for b in "xyz" for c in "rst"]


def test_planted_notices_are_found(spark):
    # The texts are made up for the test.
    rows = [
        (1, f"{PROSE[3]}\nLicensed under the Apache License, Version 2.0.\n{PROSE[5]}"),
        (2, f"{PROSE[7]}\n\n{PROSE[9]}"),
        (3, "see file: released under the MIT license\nLicensed under the Zorblax License."),
        (4, None),
        (5, ""),
        (6, " \n" * 3 + "x" * 100_000),
        (None, "This work is licensed under the GNU General Public License, version 3."),
        (7, "Licensed under CC BY-NC 4.0."),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, licence string")
    found = {(r.doc_id, r.paragraph): r.licence for r in scan_licences(docs, fit(PROSE)).collect()}
    assert found == {(1, 1): "Apache-2.0", (3, 0): "MIT", (3, 1): "unknown", (None, 0): "GPL", (7, 0): "CC-BY-NC"}


@pytest.mark.parametrize("width", [40, 72, 80])
def test_wrapped_notices_are_named(spark, width):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    )
    rows = [(i, f"{PROSE[i]}\n\n{textwrap.fill(t, width)}\n\n{PROSE[9]}") for i, t in enumerate([mit, bsd])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.paragraph): r.licence for r in scan_licences(docs, fit(PROSE)).collect()}
    assert found[0, 2] == "MIT" and found[1, 2] == "BSD"


def test_neighbouring_families_and_mere_mentions_are_told_apart(spark):
    # The sentences are made up for the test.
    expected = {
        "GNU Affero General Public License, version 3": "AGPL",
        "CC BY-NC-SA 4.0": "CC-BY-NC-SA",
        "CC BY-ND 4.0": "CC-BY-ND",
        "Eclipse Public License, version 2.0": "EPL-2.0",
        "Boost Software License, Version 1.0": "BSL-1.0",
        "This tool is available under the terms of the GNU Lesser General Public License, version 3.": "LGPL",
        "Licensed under the BSD license.": "BSD",
        "This file is licensed under the Quarry Works License.": "unknown",
        "not licensed under the terms of the MIT license": None,
        "It isn't released under the Apache License, Version 2.0.": None,
        "The driver lost his license after the accident.": None,
        "She applied for a licence to sell flowers at the market.": None,
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    found = {r.doc_id: r.licence for r in scan_licences(docs, fit(PROSE)).collect()}
    assert {text: found.get(i) for i, text in enumerate(expected)} == expected
