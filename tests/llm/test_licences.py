import tracemalloc

import pytest

from cartstrata.llm.licences import (
    document_licences,
    scan_licences,
    train_licence_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose, read_texts
from tests.support import to_sorted_tuples

# Synthetic texts that are not among the templates, mapped to their expected licence family.
UNSEEN_NOTICES = {
    "Our parser is open source, available under the MIT license!": "MIT",
    "# Licensed under the Apache\n# License, Version 2.0 (see NOTICE).": "Apache",
    "You may copy it under the terms of the GNU General Public License, version 2 or later.": "GPL",
    "The plug-in comes under the GNU Lesser General Public License, version 3.": "LGPL",
    "Server code: GNU Affero General Public License, version 3.": "AGPL",
    "Photos are licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "Figures are licensed under CC BY 4.0.": "CC-BY",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Released under the Frobnitz License.": "unknown",
    "Licensed under the Eclipse Public License, version 1.": "unknown",
    "The Apache lived in the south-west.": None,
    "Er kam mit dem Zug, version 3 of the timetable.": None,
    "All rooms are reserved for the general public.": None,
}
MARKERS = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "General Public": "GPL",
    "MIT License": "MIT",
    "rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_licence_model(
        make_documents(spark, read_texts(sample) + EDGE_CASE_ROWS)
    )


def notices(spark, model, rows):
    return [
        row.notices
        for row in scan_licences(make_documents(spark, rows), model).collect()
    ]


def test_classifies_unseen_notices(spark, model):
    actual = notices(spark, model, enumerate(UNSEEN_NOTICES))
    assert {
        text: matches[0].family if matches else None
        for text, matches in zip(UNSEEN_NOTICES, actual)
    } == UNSEEN_NOTICES
    assert not any(
        matches[0].confirmed
        for matches in actual
        if matches and matches[0].family == "unknown"
    )


def test_locates_all_notices_in_long_text(spark, model):
    first = "Released under the MIT License"
    last = "All rights reserved"
    text = f"{prose(1, 9)}\n{first}.\r\n{prose(2, 45_000)}\n\n{last}"
    (matches,) = notices(spark, model, [(1, text)])
    assert [
        (text[n.start :][: n.length], n.family, n.similarity, n.confirmed)
        for n in matches
    ] == [
        (first, "MIT", 1, True),
        (last, "proprietary", 1, True),
    ]


def test_handles_edge_case_rows_and_empty_table(spark, model):
    assert notices(spark, model, EDGE_CASE_ROWS) == [[]] * len(EDGE_CASE_ROWS)
    assert notices(spark, train_licence_model(make_documents(spark, [])), []) == []


def test_training_memory_is_bounded_for_long_lines(spark):
    docs = make_documents(spark, [(n, prose(n, 15_000)) for n in range(40)])
    tracemalloc.start()
    try:
        model = train_licence_model(docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 << 20
    (matches,) = notices(
        spark, model, [(1, f"{prose(50, 90)}\nReleased under the MIT License.")]
    )
    assert [notice.family for notice in matches] == ["MIT"]


def test_detects_all_corpus_notices_without_false_positives(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    expected = [
        (
            doc_id,
            ",".join(family for marker, family in MARKERS.items() if marker in text),
        )
        for doc_id, text in sorted(read_texts(data_dir))
    ]
    assert (
        to_sorted_tuples(
            document_licences(spark, data_dir).select("doc_id", "families")
        )
        == expected
    )
