"""Municipality suggestions against reference SQL (which pairs every official
name of the state, with no length banding)."""

from __future__ import annotations

import pytest

from quarterbook.plans import matching
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_municipality_fuzzy_match_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_matches_sql(matching.municipality_fuzzy_match(spark, folder), folder,
                              "municipality_fuzzy_match") > 0
