import re
import textwrap

from revlens.llm.licenses import BSD_2, BSD_3, ISC, MIT, TEXTS, long_texts, scan_licenses


def test_licences_are_found_despite_case_spelling_and_copyright_lines(spark):
    rows = [
        (1, "The MIT Licence (MIT)\n\nCopyright (c) 2020 A. Nobody\n" + MIT.replace("sublicense", "sub-licence").upper()),
        (2, ISC.replace(",", " ,").replace("\n", "\r\n")), (3, MIT + " But not on Sundays."), (4, None), (5, " \n"), (5, " \n"),
        (None, "released under the MIT license"), (6, "x" * 200_000), (7, BSD_2), (8, BSD_3),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.license for r in found if r.license} == {
        1: "MIT", 2: "ISC", None: "MIT", 7: "BSD-2-Clause", 8: "BSD-3-Clause"
    }
    assert all(r.digest is None for r in found if r.doc_id in (4, 5))
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_in_lines_of_their_own(spark):
    two = "Some text.\n  Released under the MIT Licence.\r\nMore text\nThis work is licensed under CC BY-NC 4.0!"
    rows = [(1, two), (1, two), (None, two), (2, "It was released under the MIT License."), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs).collect()
    assert sorted((str(r.doc_id), r.notices) for r in found) == [
        ("1", ["CC-BY-NC-4.0", "MIT"]), ("1", ["CC-BY-NC-4.0", "MIT"]), ("2", []), ("3", []), ("4", []), ("None", ["CC-BY-NC-4.0", "MIT"])
    ]
    known = spark.createDataFrame([("own", "Some text"), ("a", None)], "license string, text string")
    assert {r.doc_id: r.notices for r in scan_licenses(docs, known).collect()}[1] == ["own"]


def test_licences_are_found_however_lines_break_and_lists_are_marked(spark):
    heads = ["Copyright (c) 2020, A. Nobody\nAll rights reserved.\n\n", "/* © 2020 A. Nobody */\n", "Copyright 2019-2021 A. Nobody\n\n"]
    rows = []
    for name, text in TEXTS.items():
        for width in range(50, 100):
            wrapped = "\n\n".join(textwrap.fill(part, width) for part in text.strip().split("\n\n"))
            for mark in (r"\1. ", "* ", r"(\1) ", "  - "):
                rows.append((name, heads[width % 3] + re.sub(r"(?m)^(\d)\. ", mark, wrapped)))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and all(r.license == r.doc_id for r in found)


def test_long_licences_are_found_whole_and_without_their_appendix(spark):
    whole = {name: max((text for other, text in long_texts() if other == name), key=len) for name, _ in long_texts()}
    assert set(whole) == {"Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0"}
    wrap = lambda part: part if "Copyright (C)" in part else textwrap.fill(part, 90)  # notices keep their line
    rows = [(name, "\n\n".join(map(wrap, text.split("\n\n")))) for name, text in whole.items()]
    rows += [(name, whole[name].split("END OF TERMS AND CONDITIONS")[0]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")]
    rows.append((None, whole["GPL-3.0"][:20_000]))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and [r.doc_id for r in found if r.license != r.doc_id] == []
