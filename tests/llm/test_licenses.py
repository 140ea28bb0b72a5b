"""Test template matching against equivalent regular expressions and real license text."""

import random
import re

import pyarrow as pa
import pytest

from cellmood.llm.licenses import scan_licenses
from cellmood.llm.token_automaton import TokenAutomaton, tokenize_for_templates
from tests.llm.samples import collect_sorted_by_id, create_documents_df

BSD_LICENSE = """/* Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 *    and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" */"""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Works Ltd nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""


def test_labels_license_notices_and_ignores_altered_wording(spark):
    cases = {
        BSD_LICENSE.format(""): {"bsd-2-clause"},
        BSD_LICENSE.format(NON_ENDORSEMENT_CLAUSE): {"bsd-3-clause"},
        BSD_LICENSE.format("").replace("permitted", "not permitted"): set(),
        "This work is licensed under the GNU General Public License, version 3.": {
            "gpl-3"
        },
        "released under the terms of the GNU General Public Licence (GPL) v2": {
            "gpl-2"
        },
        "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
        "CC BY-NC-ND 3.0. All rights reserved": {
            "cc-by-nc",
            "cc-by-nc-nd",
            "all-rights-reserved",
        },
        "A driving license, version 2, issued under the MIT dome": set(),
    }
    rows = collect_sorted_by_id(scan_licenses(create_documents_df(spark, list(cases))))
    assert [{match["label"] for match in row["matches"]} for row in rows] == list(
        cases.values()
    )
    assert 1 >= rows[0]["score"] > rows[3]["score"] > rows[2]["score"] == 0


def test_automaton_matches_equivalent_regex():
    automaton = TokenAutomaton(
        [
            """a <<var;name=x;choices=b|c a>> <<beginOptional>>b <<beginOptional>>c<<endOptional>>
            <<endOptional>> a <<var;name=y;words=0-2>> c <<beginOptional>>b<<endOptional>>"""
        ]
    )
    pattern = re.compile("a(b|ca)(bc?)?a.{0,2}cb?")
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(400)]
    expected, offset = [], 0
    for text in texts:
        for start in range(len(text)):
            ends = [
                end
                for end in range(len(text) + 1)
                if pattern.fullmatch(text, start, end)
            ]
            expected += [(offset + start, 0, max(ends) - start)] if ends else []
        offset += len(text)
    tokens = tokenize_for_templates(pa.array([" ".join(text) for text in texts]))
    assert list(automaton.matches(tokens)) == expected != []


@pytest.mark.parametrize(
    "markup",
    [
        "too short",
        "a <<var;name=x;words=1-2>> b c",
        "a b c <<beginOptional>>d",
        "a b c <<other>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])
