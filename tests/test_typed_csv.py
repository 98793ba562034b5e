"""Types found in CSV files that the tests write."""

import datetime as dt

from emporia.sources import sinks, typed_csv

COLUMNS = {
    "whole": (["1", " -20 ", "+3", ""], ("bigint", 3, -20.0, 3.0, None, None)),
    "large": (["9223372036854775808", "1", "0", ""], ("double", 3, 0.0, 9223372036854775808.0, None, None)),
    "number": (["1.50", "-2", "0.25", "7"], ("double", 4, -2.0, 7.0, None, None)),
    "zip": (["02134", "10001", "94110", "1"], ("string", 4, None, None, None, None)),
    "day": (["2/3/2020", "12/31/2019", " 2021-01-05", ""], ("date", 3, None, None, dt.date(2019, 12, 31), dt.date(2021, 1, 5))),
    "no_day": (["2/30/2020", "1/1/2020", "1/2/2020", ""], ("string", 3, None, None, None, None)),
    "moment": (["2020-01-02 03:04:05.123456", "2020-01-03T23:59", "1/4/2020 1:02", ""],
               ("timestamp", 3, None, None, dt.date(2020, 1, 2), dt.date(2020, 1, 4))),
    "mixed": (["2020-01-02", "2020-01-02 03:04", "", ""], ("string", 2, None, None, None, None)),
    "blank": (["", "  ", "", ""], ("string", 0, None, None, None, None)),
    "text": (['a,"b"\nc', "é;", " x ", "1e5"], ("string", 4, None, None, None, None)),
    "point": (["1.", "2", "3", "4"], ("string", 4, None, None, None, None)),
}


def written(path, sep, encoding):
    lines = [sep.join(COLUMNS)]
    for i in range(4):
        lines.append(sep.join('"' + v[0][i].replace('"', '""') + '"' for v in COLUMNS.values()))
    path.write_bytes("\n".join(lines).encode(encoding))
    return str(path)


def test_types_come_from_all_values(spark, tmp_path):
    files = {"a": written(tmp_path / "a.csv", ",", "utf-8"), "b": written(tmp_path / "b.txt", ";", "latin-1")}
    report = typed_csv.load_typed(spark, files, str(tmp_path / "out")).collect()
    for table, path in files.items():
        got = {r.column_name: r for r in report if r.table_name == table}
        assert {c: tuple(r[2:8]) for c, r in got.items()} == {c: want for c, (_, want) in COLUMNS.items()}
        assert {(r.file_name, r.file_bytes) for r in got.values()} == {(path.rsplit("/", 1)[1], len(open(path, "rb").read()))}
        stored = sinks.read_table(spark, f"{tmp_path}/out/{table}")
        assert dict(stored.dtypes)["moment"] == "timestamp_ntz" and dict(stored.dtypes)["whole"] == "bigint"
        rows = stored.collect()
        assert [r.text for r in rows] == COLUMNS["text"][0]
        assert [r.whole for r in rows] == [1, -20, 3, None] and rows[2].day == dt.date(2021, 1, 5)
        assert rows[0].moment == dt.datetime(2020, 1, 2, 3, 4, 5, 123456)
