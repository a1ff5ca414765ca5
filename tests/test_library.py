"""Document-library listing queries and the CSV export against reference SQL."""

from __future__ import annotations

import pytest

from quarterbook.plans import exports, library
from tests.oracle import assert_matches_sql

QUERIES = [
    ("file_manifest", library.file_manifest),
    ("file_version_history", library.file_version_history),
    ("changed_files", library.changed_files),
    ("select_files", library.select_files),
    ("latest_files", library.latest_files),
    ("export_csv", exports.export_csv),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[n for n, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_library_matches_reference_sql(spark, request, which, name, query):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, name)


def test_export_refuses_unknown_type_and_writes_nothing(spark, sf001, tmp_path):
    from quarterbook.sinks.csv import export

    target = tmp_path / "out"
    df = library.file_manifest(spark, sf001)
    with pytest.raises(ValueError):
        export(spark, df, str(target), "PDF")
    assert not target.exists()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    """Commas, quotes, accents and line breaks survive the CSV round trip."""
    from quarterbook.sinks.csv import export

    rows = [("a,b", 'say "hi"'), ("São Paulo", "line\nbreak"), (None, "")]
    df = spark.createDataFrame(rows, "x string, y string")
    back = export(spark, df, str(tmp_path / "csv"), "CSV").collect()
    assert sorted((r.x or "", r.y or "") for r in back) == sorted((x or "", y or "") for x, y in rows)


def test_csv_and_changed_files_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append((sorted(tuple(r) for r in exports.export_csv(spark, sf001).collect()),
                            sorted(r.file_id for r in library.changed_files(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
