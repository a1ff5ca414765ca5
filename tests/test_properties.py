"""Property tests: column expressions against plain-Python references on
generated text, and the storage manifest against the file system."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarterbook.functions.dates import parse_dmy
from quarterbook.functions.text import fold

DATE_LIKE = st.one_of(
    st.builds(lambda d, m, y, sep: f"{d}{sep}{m}{sep}{y}", st.integers(0, 40), st.integers(0, 14),
              st.integers(0, 2100), st.sampled_from(["/", "-", "/"])),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y}", st.integers(1, 31), st.integers(1, 12), st.integers(1900, 2099)),
    st.text(alphabet="0123456789/ :-T", max_size=14),
)


def python_dmy(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_LIKE, min_size=50, max_size=200))
def test_parse_dmy_matches_a_strict_python_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_dmy(df.t).alias("d")).collect()]
    assert got == [python_dmy(t) for t in texts]


# Latin-1 and Latin Extended-A: the letters of Portuguese and Western European
# names, whose case mappings are the same in every Unicode version.
LATIN = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x17F), max_size=20)


@settings(max_examples=5, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LATIN, min_size=50, max_size=200))
def test_fold_matches_decomposition_on_latin_text(spark, texts):
    """On Latin text, folding equals NFD, marks removed, ’ made ASCII, upper case,
    for both composed and decomposed input."""
    rows = [(t,) for t in texts] + [(unicodedata.normalize("NFD", t),) for t in texts]
    df = spark.createDataFrame(rows, "t string")
    got = [r.f for r in df.select(fold(df.t).alias("f")).collect()]

    def ref(t):
        stripped = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
        return stripped.replace("’", "'").upper()

    assert got == [ref(t) for (t,) in rows]


def test_storage_manifest_lists_every_file(spark, tmp_path, monkeypatch):
    from quarterbook.sources import listing

    monkeypatch.setattr(listing, "PIECE", 7)
    root = tmp_path / "root"
    (root / "none").mkdir(parents=True)
    assert listing.storage_manifest(spark, str(root)).count() == 0
    names = ["x.XLSX", "_hidden", ".dotted", "São Paulo%20=1.csv", "empty"] + [f"f{k}" for k in range(20)]
    expected = set()
    for folder in ("", "a", "a/b c", "_d/.e"):
        (root / folder).mkdir(parents=True, exist_ok=True)
        for k, name in enumerate(names):
            (root / folder / name).write_bytes(b"x" * (k % 5 if name != "empty" else 0))
            os.utime(root / folder / name, (1_700_000_000 + k, 1_700_000_000 + k))
            expected.add((folder, name, k % 5 if name != "empty" else 0, 1_700_000_000 + k))
    rows = listing.storage_manifest(spark, str(root) + "/").collect()
    assert len(rows) == len(expected)
    assert {(r.folder, r.file_name, r.file_size, int(r.time_last_modified.timestamp())) for r in rows} == expected
    with pytest.raises(Exception, match="missing"):
        listing.storage_manifest(spark, str(tmp_path / "missing"))


def test_storage_manifest_takes_no_files_through_python(spark, tmp_path, monkeypatch):
    from quarterbook.sources import listing

    names = ["plain", "_hidden", "100%n", "[a]{b}*?", "back\\slash", "two\nlines", "%20 é"]
    for folder in names:
        (tmp_path / folder).mkdir()
        for name in names:
            (tmp_path / folder / name).write_text(name)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    rows = listing.storage_manifest(spark, str(tmp_path)).collect()
    assert sorted((r.folder, r.file_name, r.file_size) for r in rows) == sorted(
        (folder, name, len(name.encode())) for folder in names for name in names)


def test_scale_conf_sizes_partitions_from_input():
    from quarterbook.session import scale_conf

    conf = scale_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 80_000
    assert int(conf["spark.sql.files.maxPartitionBytes"]) > 1024 ** 3
    assert scale_conf(10, 8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.enabled"] == "true"
