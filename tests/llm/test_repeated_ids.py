"""Rows that share an id but not their text lose nothing that is unique.  All rows are made up for the tests."""

import hashlib
import re

from breachlens.llm import lines, warc


def test_lines_of_texts_with_one_id(spark):
    shared = "shared line one\nshared line two"
    rows = [(1, f"first\n{shared}", "a"), (2, f"{shared}\nmore", "b"), (2, "unique one\nunique two\nunique three", "c"), (2, None, "d")]
    table = spark.createDataFrame([(*r, "w", "x", "y", "z") for r in rows],
                                  "doc_id long, text string, name string, _text string, `drop` string, `row` string, key string")
    got = lines.remove_repeated_lines(table)
    assert got.columns == [*table.columns, "n_lines", "n_removed_lines"]
    assert {r.name: (r.text, r._text, r.key) for r in got.collect()} == {
        "a": (rows[0][1], "w", "z"), "b": ("more", "w", "z"), "c": (rows[2][1], "w", "z"), "d": (None, "w", "z")}


def test_pages_with_one_id(spark, tmp_path):
    long, other, edge = "<p>same</p>" * 100, "<p>another</p>" * 100, "x" * 1000
    rows = [(1, "u1", long), (1, "u1b", other), (2, "u2", long), (3, "u3", long[:-1] + "!"), (3, "u3", other),
            (4, "u4", edge), (5, "u5", edge), (6, "u6", edge[1:]), (7, "u7", edge[1:])]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = {(r.page_id, r.payload_digest): (r.record_type, r.refers_to, r.payload_bytes) for r in
           warc.resolved(warc.read_archives(spark, path)).collect()}
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    refers = {(1, long): 2, (1, other): 3, (4, edge): 5}
    assert got == {(i, sha1(html)): ("revisit" if (i, html) in refers else "response", refers.get((i, html)), len(html)) for i, _, html in rows}


def test_revisits_name_their_response_in_standard_headers(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(1, "u1", "x" * 2000), (2, "u2", "x" * 2000)], "page_id long, url string, html string"), path)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    ids = dict(re.findall(r"WARC-Type: (\w+)\s+WARC-Record-ID: (\S+)", text))
    assert re.findall(r"WARC-Refers-To: (\S+)\s+WARC-Refers-To-Target-URI: (\S+)", text) == [(ids["response"], "u2")]
