"""A growing folder of text files gives the same incidents as the texts in a table.  The briefs are made up for the test."""

from breachlens.streaming import briefs

TEXTS = {
    1: "Title\nMarch 2020: A hospital paid $2 million after ransomware.\nPage 2\nMay 2021: Someone hacked an exchange, taking $12,500.",
    2: "No dated paragraph here.\nmay 2021: nor here", 3: " \n", 4: "June 2019: Phishing at a Bank in Łódź.\r\nJuly 2003: Too early.",
    5: "July 2022: Nothing known\n\n- more",
}


def _load(spark, root, *new):
    (root / "in").mkdir(exist_ok=True)
    for i in new:
        (root / f"in/{i}.txt").write_bytes(TEXTS[i].encode())
    briefs.load_new_briefs(spark, str(root / "in"), str(root / "state"), str(root / "out"), files_per_batch=2)
    return sorted(map(tuple, briefs.read_incidents(spark, str(root / "out")).collect()), key=str)


def test_only_new_files_are_read(spark, tmp_path):
    first = _load(spark, tmp_path, 2, 4)
    assert [r[:3] for r in first] == [(4, 1, 2019)] and first[0][4:] == ("financial", "phishing", None)
    (tmp_path / "in/4.txt").write_text("June 2019: This text was read before.")
    (tmp_path / "in/notes.txt").write_text("June 2019: This is no brief.")
    both = _load(spark, tmp_path, 1, 3, 5)
    table = spark.createDataFrame(list(TEXTS.items()), "brief_id long, body string")
    assert both == sorted(map(tuple, briefs.brief_incidents(table).collect()), key=str)
    assert [r[0] for r in both] == [1, 1, 4, 5] and {r[4:] for r in both[:2]} == {
        ("healthcare", "ransomware", 2e6), ("financial", "hack", 12500.0)}
    assert _load(spark, tmp_path) == both
    assert {(r.brief_id, r.file_name) for r in briefs.read_undated(spark, str(tmp_path / "out")).collect()} == {(2, "2.txt"), (3, "3.txt")}
