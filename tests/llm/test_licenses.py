import random

import pytest

from acreline.llm import license_templates as wordings
from acreline.llm import queries
from acreline.llm.licenses import scan_licenses
from tests.compare import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe, generate_text


def test_detects_notices_at_every_level_and_ignores_mentions(spark):
    header = wordings.GNU_HEADER.format("GNU Affero General Public License", 3).replace(
        "\n", "\n# "
    )
    cases = [
        (f"{generate_text(1, 30_000)}\nRELEASED under the MIT licence", ["MIT"]),
        (
            "Copyright 2020 Someone. All rights reserved. Read on.",
            ["All-Rights-Reserved"],
        ),
        (
            "Licensed under CC BY-NC 4.0.\nSPDX-License-Identifier: GPL-2.0",
            ["CC-BY-NC-4.0", "GPL-2.0"],
        ),
        (f"# Tool\n#\n# {header}\n#\n{generate_text(2, 200)}", ["AGPL-3.0"]),
        (
            f"(c) Someone\n\n{wordings.BSD_CONDITIONS}\n\n{wordings.BSD_DISCLAIMER}",
            ["BSD-2-Clause"],
        ),
        (
            "This work is licensed under the Homemade License. The rights of MIT are reserved.",
            [],
        ),
    ]
    rows = [*EDGE_CASE_ROWS, *((100 + n, text) for n, (text, _) in enumerate(cases))]
    actual = to_tuples(scan_licenses(make_dataframe(spark, rows)))
    assert len(actual) == len(rows)
    assert {row[0]: row[3] for row in actual if row[1:] != (None, None, [])} == {
        100 + n: licenses for n, (_, licenses) in enumerate(cases) if licenses
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    def bigrams(text: str) -> set:
        return set(zip(text.split(), text.split()[1:]))

    rng = random.Random(8)
    templates = [
        (f"L{n:02}", generate_text(n // 2, 2 + 3 * (n // 2), 200)) for n in range(24)
    ]
    rows, expected = [], []
    for n in range(400):
        words = rng.choice(templates)[1].split()
        extra_words = generate_text(n, rng.randrange(len(words)), 200).split()
        text = " ".join(words[rng.randrange(len(words) // 2 + 1) :] + extra_words)
        doc_bigrams = bigrams(text)
        neg_dice, name = min(
            (
                -2
                * len(doc_bigrams & bigrams(t))
                / (len(doc_bigrams) + len(bigrams(t))),
                name,
            )
            for name, t in templates
        )
        rows.append((n, text))
        expected.append(
            (n, name, -neg_dice, [name])
            if -neg_dice >= threshold
            else (n, None, None, [])
        )
    assert (
        sorted(
            to_tuples(scan_licenses(make_dataframe(spark, rows), templates, threshold))
        )
        == expected
    )


def test_no_documents_and_no_templates(spark):
    assert to_tuples(scan_licenses(make_dataframe(spark, []))) == []
    assert to_tuples(
        scan_licenses(make_dataframe(spark, [(1, "All rights reserved")]), [])
    ) == [(1, None, None, [])]


def test_query_plan_uses_only_native_operators_and_equi_joins(
    spark, small_source, capsys
):
    queries.document_licenses(spark, small_source).explain()
    plan = capsys.readouterr().out
    assert [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop", "Cartesian")
        if keyword in plan
    ] == []
