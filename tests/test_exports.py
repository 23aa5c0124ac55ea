"""CSV exports: what loads, what is refused, and what becomes of the other sources.  All rows are made up for the tests."""

import pytest

from breachlens.plans import exports, victims

HEADER = "listing_id,organisation,year,records_lost,story"


def _write(folder, name, *lines, encoding="utf-8"):
    (folder / name).write_bytes("\n".join(lines).encode(encoding))


def _load(spark, folder, *sources, **changed):
    wanted = {s: exports.EXPORTS[s] for s in sources} | changed
    out = str(folder / "out")
    rows = exports.load_exports(spark, str(folder), out, wanted).collect()
    return {(r.source_id, r.record_id): (r.year, r.entity, r.records) for r in rows}, {
        r.source_id: r for r in spark.read.parquet(f"{out}/status").collect()}


def test_values_with_quotes_separators_and_line_breaks(spark, tmp_path):
    _write(tmp_path, "iib.csv", HEADER,
           '1,"Acme, ""North"" Ltd",2019.7,"1,234,567","first line', 'second; line"', '2, Ünï Łódź ,2020,3m,',
           '2, Ünï Łódź ,2020,3m,', '2, Ünï Łódź ,2020,4m,', '3,,2020,1,no victim', '4,"  ",2020,1,', '5,visualisation of 2020,2020,1,',
           '6,Too early,2003,1,', '7,No year,unknown,1,', '8,back\\slash,2021,"",""')
    _write(tmp_path, "dben.csv", " Listing_ID ;Organisation;Year;Records_Lost", '1;"semi;colon, comma";2021;1.234.567')
    rows, status = _load(spark, tmp_path, "IIB", "DBEN")
    assert rows == {("IIB", 1): (2019, 'Acme, "North" Ltd', 1234567.0), ("IIB", 2): (2020, "Ünï Łódź", rows["IIB", 2][2]),
                    ("IIB", 8): (2021, "back\\slash", None), ("DBEN", 1): (2021, "semi;colon, comma", 1234567.0)}
    # An exact copy counts once, a corrected row with the same id does not go.
    assert (status["IIB"].status, status["IIB"].rows_read, status["IIB"].rows_kept) == ("loaded", 10, 4)


def test_other_encoding_and_other_feeds(spark, tmp_path):
    _write(tmp_path, "df1.csv", HEADER, "1,Société Générale,2020,40k,", encoding="latin-1")
    _write(tmp_path, "hhs.csv", "notice_id,name_of_covered_entity,date_of_breach,individuals_affected",
           '1,Clinic,02/28/2020,"12,345"', '2,Clinic,"01/01/2020, 01/02/2020",1', "3,,5 May 2021,")
    _write(tmp_path, "exploits.csv", "exploit_id,protocol,year", "1,Vault,2022")
    latin = exports.Export("df1.csv", exports.LISTINGS, encoding="ISO-8859-1")
    rows, status = _load(spark, tmp_path, "HHS", "DHL", DF1=latin)
    assert rows == {("DF1", 1): (2020, "Société Générale", 40000.0), ("HHS", 1): (2020, "Clinic", 12345.0),
                    ("HHS", 3): (2021, None, None), ("DHL", 1): (2022, "Vault", None)}


def test_missing_and_broken_exports_leave_the_others_alone(spark, tmp_path):
    _write(tmp_path, "iib.csv", HEADER, "1,Acme,2020,1,")
    _write(tmp_path, "dbn.csv", "something,else", "1,2")
    _write(tmp_path, "df1.csv", HEADER, "1,Fine,2020,1,", '2,"quote left open,2020,1,', "3,Swallowed,2020,1,")
    _write(tmp_path, "states.csv")
    rows, status = _load(spark, tmp_path, "IIB", "HHS", "DBN", "DF1", "WA")
    assert rows == {("IIB", 1): (2020, "Acme", 1.0)}
    assert {s: r.status for s, r in status.items()} == {
        "IIB": "loaded", "HHS": "missing", "DBN": "failed", "DF1": "failed", "WA": "failed"}
    assert "organisation" in status["DBN"].reason and status["DF1"].rows_kept is None


def test_nothing_to_load_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the 8 exports"):
        exports.load_exports(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.status for r in spark.read.parquet(str(tmp_path / "out/status")).collect()} == {"missing"}


NAMES = [("IIB", 1, 2020, "Norvex Labs", 1.0), ("CE", 1, 2018, "NORVEX LABS", None), ("CE", 2, 2022, "Norvex \t Labs", 5.0),
         ("CE", 3, 2021, "Nörvex Labs", 1.0), ("WA", 4, 2021, None, 1.0), ("WA", 5, 2021, "Undisclosed  Organization", 1.0)]


def test_victims_have_one_stable_id(spark, tmp_path):
    def registered(rows, name):
        found = victims.register_victims(spark.createDataFrame(rows, exports.SCHEMA), str(tmp_path / name))
        return {r.victim: r for r in found.collect()}

    first = registered(NAMES, "a")
    r = first["norvex labs"]
    assert set(first) == {"norvex labs", "nörvex labs"}
    assert (r.n_incidents, r.n_spellings, r.n_sources, r.first_year, r.last_year) == (3, 3, 2, 2018, 2022)
    more = registered([("DHL", 9, 2020, "Another", 1.0), *reversed(NAMES)], "b")
    assert {v: more[v].victim_id for v in first} == {v: first[v].victim_id for v in first}
    records = spark.read.parquet(str(tmp_path / "a/records")).collect()
    assert {(x.source_id, x.record_id) for x in records if x.victim_id == r.victim_id} == {("IIB", 1), ("CE", 1), ("CE", 2)}


def test_two_victims_with_one_id_are_noticed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(victims, "victim_id", lambda victim: victims.F.length(victim).cast("long"))
    with pytest.raises(ValueError, match="share the id 11"):
        victims.register_victims(spark.createDataFrame(NAMES, exports.SCHEMA), str(tmp_path / "v"))


def test_registry_of_all_sources(spark, odd):
    rows = exports.source_records(spark, odd).collect()
    known = [r for r in rows if r.entity and " ".join(r.entity.lower().split()) != "undisclosed organization"]
    got = victims.victim_registry(spark, odd).collect()
    assert sum(r.n_incidents for r in got) == len(known)
    assert {r.victim for r in got} == {" ".join(r.entity.lower().split()) for r in known}
    assert len({r.victim_id for r in got}) == len(got)
