import re
import textwrap

from farepath.llm.licence_scan import known_licences, with_licence


def test_layout_spelling_and_owner_make_no_difference(spark, make_docs):
    texts = {r.licence: r.text for r in known_licences(spark).collect()}
    mit = texts["MIT"].replace("<year> <copyright holders>", "2020 Made Up Owner")
    rows = [(1, mit), (2, mit.upper().replace("\n", "\r\n").replace('"', "'")), (3, mit.replace("MIT License", "* MIT Licence *")), (4, mit + "\nand more"),
            (5, None), (6, "Copyright 2020"), (7, texts["ISC"]), (8, "x " * 50_000), (None, texts["ISC"]), (7, texts["ISC"])]
    got = [(r.doc_id, r.licence, r.source) for r in with_licence(make_docs(rows).selectExpr("*", "1 AS licence"), known_licences(spark)).collect()]
    want = [(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, None), (5, None), (6, None), (7, "ISC"), (8, None), (None, "ISC"), (7, "ISC")]
    assert sorted(got, key=str) == sorted(((i, x, "made") for i, x in want), key=str)
    assert with_licence(make_docs([]), known_licences(spark)).collect() == []


def test_every_licence_has_its_own_digest(spark):
    known = known_licences(spark)
    assert [r.licence == r.name for r in with_licence(known.selectExpr("licence AS name", "text"), known).collect()] == [True] * known.count()


def test_line_breaks_make_no_difference(spark):
    known = known_licences(spark)
    rows = []
    for r in known.collect():
        paragraphs = [" ".join(x.split()) for x in re.split(r"\n\s*\n", r.text)]
        for width in (50, 60, 66, 72, 79, 100, 10_000):
            rows.append((r.licence, width, "\n\n".join(textwrap.fill(x, width, break_long_words=False, break_on_hyphens=False) for x in paragraphs)))
    found = with_licence(spark.createDataFrame(rows, "name string, width int, text string"), known)
    assert [(r.name, r.width) for r in found.filter("licence IS DISTINCT FROM name").collect()] == []


def test_only_notices_are_left_out(spark, make_docs):
    isc = {r.licence: r.text for r in known_licences(spark).collect()}["ISC"]
    blank = "Copyright (c) <year> <copyright holders>"
    notices = ["Copyright 2020 Made Up Owner", "(c) 2020 Made Up Owner. All rights reserved.", "Copyright © Made Up Owner", "Copyright The Made Up Owners, 2019-2020"]
    rows = [(i, isc.replace(blank, x)) for i, x in enumerate(notices)] + [(9, isc + "\ncopyright law applies too")]
    assert {r.doc_id: r.licence for r in with_licence(make_docs(rows), known_licences(spark)).collect()} == {0: "ISC", 1: "ISC", 2: "ISC", 3: "ISC", 9: None}


def test_common_licences_are_known(spark):
    names = {r.licence for r in known_licences(spark).collect()}
    assert names >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"}
