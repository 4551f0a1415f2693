"""Tests for license scanning. The notices are synthetic test data and grant no license."""

import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from ledgermill.llm import licenses, queries
from ledgermill.llm.licenses import CONFIDENCE_BY_KIND, LicenseRule
from tests.llm.samples import make_documents_df, sort_rows, make_edge_case_rows
from tests.support import plan_of, read_table_rows, tuples

RULES = licenses.load_default_rules()
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General\nPublic License v2.1": "gpl,lgpl-2.1",
    "Copyright (c) 2020 Nobody. ALL RIGHTS RESERVED. cc_by": "cc-by,copyright,reserved",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: GPL-2.0+": "gpl-2.0-or-later",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2.0-only",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": "apache-2.0,llvm-exception",
    "SPDX-License-Identifier: (LGPL-2.1+ OR MIT) AND Zlib": "lgpl-2.1-or-later,mit,zlib",
    "SPDX-License-Identifier: GPL-3.0-or-later OR BSD-3-Clause": "bsd-3-clause,gpl-3.0-or-later",
    "SPDX-License-Identifier: LicenseRef-Our-Own OR AGPL-3.0-only": "agpl-3.0-only",
    "SPDX-License-Identifier: ISC\nNeeds C++ and zlib.": "isc",
    "Code: GPLv3+. Pictures: cc+by": "cc-by,gpl-3.0-or-later",
    "Use it under the GNU GPL version 2 or later.": "gpl-2.0-or-later",
    "The server is AGPL; the client has the 2-clause BSD license.": "agpl,bsd-2-clause",
    "GNU Free Documentation License, Version 1.3": "gfdl-1.3",
    "Mozilla Public License, v. 2.0, or Eclipse Public License 1.0": "epl-1.0,mpl-2.0",
    "Choose the EUPL-1.2, CDDL 1.1 or CeCILL-B.": "cddl,cecill,eupl-1.2",
    "The Artistic License 2.0 and the Boost Software License apply.": "artistic-2.0,bsl-1.0",
    "Fonts: SIL Open Font License. Data: Open Database License.": "odbl,ofl-1.1",
    "Moved from the Server Side Public License to the Business Source License": "busl-1.1,sspl-1.0",
    "CC0 1.0 Universal, or The Unlicense": "cc0-1.0,unlicense",
    "This photograph is in the public domain.": "public-domain",
    "Open Government Licence v3.0": "ogl-uk",
    "Python Software Foundation License; Microsoft Public License": "ms-pl,psf-2.0",
    "No part of this book may be reproduced. For personal use only.": "personal-use,proprietary",
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Released under the MIT License, or the Apache License, Version 2.0": "apache-2.0,mit",
    "This is not licensed under the MIT License.": "",
    "It is not released under CC BY-SA.": "cc-by",
    "Tous droits réservés": "reserved",
    "acc by, cc byé, cc by, general public licenses, Kaffee mit Milch": "",
}


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Apply every rule without the keyword prefilter and resolve suppression pairwise."""
    kinds, results = list(CONFIDENCE_BY_KIND), []
    regexes = (
        f" (?={rule.after and f'(?:{rule.after}) '}({rule.pattern}) )" for rule in RULES
    )
    patterns = [
        re.compile(" " + regex[1:].replace(" ", r"(?:\+? )"), re.ASCII)
        for regex in regexes
    ]
    for doc_id, text in rows:
        words = re.findall(
            rf"{licenses.WORD_PATTERN}\+?", (text or "").encode().lower().decode()
        )
        normalized = f" {' '.join(words)} "
        detections = []
        for rule_index, (rule, pattern) in enumerate(zip(RULES, patterns)):
            for match in pattern.finditer(normalized):
                start, rank = normalized.count(" ", 1, match.start(1)), (
                    kinds.index(rule.kind),
                    rule_index,
                )
                detections.append((start, start + len(match[1].split(" ")), rank, rule))
        unsuppressed = [
            rule
            for start, end, rank, rule in detections
            if rule.kind != "denial"
            and not any(
                (
                    other_rank < rank
                    if (other_start, other_end) == (start, end)
                    else other_rank[0] <= rank[0]
                )
                for other_start, other_end, other_rank, _ in detections
                if other_start <= start and end <= other_end
            )
        ]
        starts = [start for start, _, _, rule in detections if rule.base]
        base_labels = {rule.label for *_, rule in detections if rule.base}
        labels = [
            ",".join(sorted(names))
            for names in (base_labels, base_labels | {r.label for r in unsuppressed})
        ]
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        score = max(
            (CONFIDENCE_BY_KIND[rule.kind] for rule in unsuppressed), default=0.0
        )
        results.append((doc_id, len(words), *match_stats, *labels, score))
    return sort_rows(results)


def test_scan_matches_brute_force_on_notices_and_edge_cases(spark):
    rows = [*enumerate(NOTICES), (50, " ".join(NOTICES) * 3), (51, "cc by " * 300)]
    rows += [(0, "cc by"), rows[1], *make_edge_case_rows(long_words=20_000)]
    actual = tuples(licenses.scan_licenses(make_documents_df(spark, rows)))
    assert actual == brute_force(rows)
    assert set(enumerate(NOTICES.values())) <= {(row[0], row[6]) for row in actual}


def test_only_enclosing_match_of_equal_or_higher_priority_suppresses(spark):
    rules = [
        LicenseRule("hint", "wide", "a", "a b c d"),
        LicenseRule("name", "first", "b", "b c"),
        LicenseRule("name", "second", "c", r"\S+ c"),
        LicenseRule("name", "crossing", "d", "c d"),
        LicenseRule("text", "strong", "c", "c"),
        LicenseRule("text", "gated", "absent", "a"),
    ]
    detections_df = licenses.find_licenses(
        make_documents_df(spark, [(1, "x A, b-c d")]), rules
    )
    assert tuples(detections_df, "label", "first_word", "end_word", "suppressed") == [
        ("crossing", 3, 5, False),
        ("first", 2, 4, False),
        ("second", 2, 4, True),
        ("strong", 3, 4, False),
        ("wide", 1, 5, False),
    ]


def test_every_rule_has_a_match_containing_its_keyword():
    fast_settings = settings(database=None, deadline=None, phases=[Phase.generate])
    assert len(RULES) > 250
    for rule in RULES:
        pattern = re.compile(re.sub(r"\(\?!.*?\)", "", rule.pattern), re.ASCII)
        example = find(
            st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings
        )
        assert rule.keyword in re.split("[ +]", f"{rule.after} {example}"), rule


def test_query_matches_brute_force_without_python_udfs_or_joins(spark, shared_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shared_dir, "documents")
    ]
    result_df = queries.document_licenses(spark, shared_dir)
    assert tuples(result_df) == brute_force(rows)
    assert not re.search("Python|Arrow|Pandas|RDD|Join", plan_of(result_df))
