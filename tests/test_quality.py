"""Data-quality queries against reference SQL, plus brute-force checks."""

from __future__ import annotations

import pytest

from quarterbook.plans import quality as q
from tests.oracle import assert_matches_sql, duck

QUERIES = [
    ("invalid_contract_dates", q.invalid_contract_dates),
    ("orphan_bridge_rows", q.orphan_bridge_rows),
    ("repeated_bridge_pairs", q.repeated_bridge_pairs),
    ("unregistered_companies", q.unregistered_companies),
    ("unmatched_municipalities", q.unmatched_municipalities),
    ("unmatched_industries", q.unmatched_industries),
    ("duplicate_keys", q.duplicate_keys),
    ("filing_unit_mismatch", q.filing_unit_mismatch),
    ("project_filing_counts", q.project_filing_counts),
    ("unit_filing_counts", q.unit_filing_counts),
    ("filing_lag", q.filing_lag),
    ("late_filing_restatements", q.late_filing_restatements),
    ("validate_inputs", q.validate_inputs),
    ("projects_without_companies", q.projects_without_companies),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[n for n, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_reference_sql(spark, request, which, name, query):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, name)


def test_conflicting_company_records_brute_force(spark, odd):
    """Against a pandas computation of the same rule."""
    got = {(r.cnpj, r.column_name): list(r["values"]) for r in q.conflicting_company_records(spark, odd).collect()}
    pdf = duck(odd).sql("SELECT DISTINCT * FROM informacoes_empresas").df()
    want = {}
    for cnpj, grp in pdf.groupby("cnpj"):
        if len(grp) < 2:
            continue
        for col in ["empresa", "municipio", "uf", "porte", "cnae_subclasse"]:
            vals = set(None if v is None or v != v else v for v in grp[col])
            if len(vals) >= 2:
                want[(cnpj, col)] = ([None] if None in vals else []) + sorted(v for v in vals if v is not None)
    assert got == want
    assert want


def test_missing_declared_column_fails_validation(spark, tmp_path, sf001):
    """A portfolio without a declared column stops validation."""
    from quarterbook.sources.inputs import MissingColumnError

    folder = tmp_path / "inputs"
    for name in ["portfolio", "projetos_empresas", "informacoes_empresas", "info_unidades_embrapii",
                 "ibge_municipios", "cnae_ibge", "pedidos_pi"]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "portfolio":
            df = df.drop("data_contrato")
        df.write.parquet(str(folder / f"{name}.parquet"))
    with pytest.raises(MissingColumnError):
        q.validate(spark, str(folder), str(tmp_path / "quarantine"))


def test_validation_of_clean_inputs_after_bad_ones(spark, tmp_path):
    """Made-up extracts: rules that nothing breaks count 0, also where an earlier check found rows."""
    import pytest

    from quarterbook.plans.quality import validate
    from quarterbook.sources.inputs import REPORT_INPUTS, SCHEMAS, MissingColumnError, table_path

    folder = str(tmp_path / "in")
    for name in REPORT_INPUTS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(folder, name))
    bridge = table_path(folder, "projetos_empresas")
    spark.createDataFrame([("P1", None, 1)], SCHEMAS["projetos_empresas"]).write.mode("overwrite").parquet(bridge)
    counts = lambda: {r.rule: r.failing for r in validate(spark, folder, str(tmp_path / "out")).where("failing > 0").collect()}
    assert counts() == {"cnpj_null": 1, "project_unknown": 1}
    spark.createDataFrame([], SCHEMAS["projetos_empresas"]).write.mode("overwrite").parquet(bridge)
    assert counts() == {}
    spark.createDataFrame([], SCHEMAS["projetos_empresas"]).drop("cnpj").write.mode("overwrite").parquet(bridge)
    with pytest.raises(MissingColumnError):
        counts()
