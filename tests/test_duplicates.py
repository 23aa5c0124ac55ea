"""Which source each lost incident lost to, on rows made up for the test and on whole tables."""

import collections
import random

from breachlens.plans import duplicates, incidents

SCHEMA = ("entity string, year int, method_category string, source_id string, source_priority int, row_key long, row_sub int")


def test_every_lost_row_names_its_winner(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "B", None, "", "Undisclosed Organization"]), 2020 + i % 2, rng.choice("xy"),
             incidents.SOURCES[p := rng.randrange(9)], p, i // 2, i % 2) for i in range(400)]
    rows += [("one large group", 2020, "x", "CE", 6, i, 0) for i in range(3000)] + [("one large group", 2020, "x", "HHS", 1, 7, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = collections.defaultdict(list)
    for entity, year, method, source, *order in rows:
        if entity and entity != "Undisclosed Organization":
            groups[entity, year, method].append((*order, source))
    expected = {(r[3], r[1], r[2], min(g)[3], min(g)[1], min(g)[2]) for g in groups.values() for r in g if r != min(g)}
    lost = duplicates.lost_rows(df)
    got = [tuple(r) for r in lost.collect()]
    assert len(got) == len(expected) and set(got) == expected
    for r in duplicates.report(df, lost).collect():
        assert r.rows_before == sum(x[3] == r.source_id for x in rows)
        assert r.lost_same == sum(x[0] == x[3] == r.source_id for x in expected)
        assert r.rows_before == r.rows_after + r.lost_same + r.lost_earlier


def test_report_accounts_for_the_canonical_table(spark, odd, tmp_path):
    got = {r.source_id: r for r in duplicates.canonical_dedup_report(spark, odd, str(tmp_path / "d")).collect()}
    assert sum(r.rows_after for r in got.values()) == incidents.unified_incidents(spark, odd).count()
    assert got["IIB"].lost_earlier == 0 and sum(r.lost_earlier for r in got.values()) > 0
    lost = spark.read.parquet(str(tmp_path / "d/lost"))
    assert lost.count() == sum(r.lost_same + r.lost_earlier for r in got.values())
