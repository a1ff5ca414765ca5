"""Industry-code suggestions: exact naive Bayes arg-max against brute force, and
held-out accuracy against always suggesting the most frequent code."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from quarterbook.plans import suggestions


def _brute_force(train_rows, target_names, alpha=1.0):
    def toks(name):
        import re
        import unicodedata

        folded = "".join(c for c in unicodedata.normalize("NFD", name or "")
                         if not unicodedata.category(c).startswith("M")).replace("’", "'").upper()
        return {t for t in re.split(r"[^A-Z0-9]+", folded)
                if t and t not in suggestions.LEGAL_FORM_WORDS}

    docs = set(train_rows)
    n_k = Counter(); docs_k = Counter(); n_tk = Counter(); vocab = set()
    for _, name, code in docs:
        docs_k[code] += 1
        for t in toks(name):
            n_k[code] += 1; n_tk[(t, code)] += 1; vocab.add(t)
    out = {}
    for name in target_names:
        ts = toks(name)
        scores = []
        for k in docs_k:
            s = math.log(docs_k[k] / len(docs))
            for t in ts:
                s += math.log((n_tk[(t, k)] + alpha) / (n_k[k] + alpha * len(vocab)))
            scores.append((s, k))
        out[name] = max(scores)
    return out


def test_prediction_is_the_exact_argmax(spark):
    """Made-up company names and codes."""
    train_rows = [("1", "Alfa Motores Ltda", "M1"), ("2", "Beta Motores", "M1"), ("3", "Gama Software", "S1"),
                  ("4", "Delta Software Sistemas", "S1"), ("5", "Épsilon Agro", "A1"), ("6", "Zeta Agro Grãos", "A1"),
                  ("7", "Eta Consultoria", "C1"), ("8", "Teta Motores Software", "M1")]
    targets = ["Nova Motores", "Sistemas Ágeis", "Grãos do Sul", "Xyz", "Motores Software Agro", None]
    df = spark.createDataFrame(train_rows, "cnpj string, empresa string, code string")
    model = suggestions.train(df)
    t = spark.createDataFrame([(str(i), n) for i, n in enumerate(targets)], "cnpj string, empresa string")
    got = {r.empresa: (r.score, r.code) for r in suggestions.predict(model, t).collect()}
    want = _brute_force(train_rows, targets)
    for name in targets:
        assert abs(got[name][0] - want[name][0]) < 1e-9
        assert got[name][1] == want[name][1] or abs(got[name][0] - want[name][0]) < 1e-9


def test_held_out_accuracy_beats_the_majority_baseline(spark):
    """Made-up names where an activity word determines the code for 80% of the
    companies; the model must learn it from the training split."""
    import random

    rng = random.Random(7)
    activities = {"MOTORES": "2910-7/01", "SOFTWARE": "6201-5/01", "GRAOS": "0111-3/01", "FARMA": "2121-1/01"}
    codes = list(activities.values()) + ["9999-9/99"]
    rows = []
    for i in range(2000):
        word, code = rng.choice(list(activities.items()))
        if rng.random() < 0.2:
            code = rng.choice(codes)
        rows.append((f"{i:08d}", f"Empresa {rng.randint(0, 300)} {word} Ltda", code))
    df = spark.createDataFrame(rows, "cnpj string, empresa string, code string")
    held = F.abs(F.xxhash64("cnpj")) % 5 == 0
    train_df, test_df = df.where(~held), df.where(held)
    pred = suggestions.predict(suggestions.train(train_df), test_df.select("cnpj", "empresa"))
    scored = test_df.join(pred.select("cnpj", F.col("code").alias("pred")), "cnpj")
    assert scored.count() == test_df.count()
    accuracy = scored.where(F.col("code") == F.col("pred")).count() / scored.count()
    top = train_df.groupBy("code").count().orderBy(F.desc("count"), "code").first().code
    baseline = test_df.where(F.col("code") == top).count() / test_df.count()
    assert accuracy >= 0.75 and accuracy > baseline + 0.3


def test_every_registry_company_gets_a_prediction(spark, sf01):
    from quarterbook.sources.inputs import read_table

    companies = read_table(spark, sf01, "informacoes_empresas").select("cnpj", "empresa")
    codes = read_table(spark, sf01, "cnae_ibge").select(F.col("subclasse2").alias("code"))
    known = read_table(spark, sf01, "informacoes_empresas").join(
        codes, F.col("cnae_subclasse") == F.col("code")).select("cnpj", "empresa", "code")
    pred = suggestions.predict(suggestions.train(known), companies)
    assert pred.where(F.col("code").isNull()).count() == 0
    # One row for each registry row, repeated ones included.
    assert pred.select("cnpj", "empresa").exceptAll(companies).count() == 0
    assert pred.count() == companies.count()


def test_suggestion_query_covers_missing_and_unknown_codes(spark, odd):
    out = suggestions.industry_code_suggestion(spark, odd)
    rows = out.collect()
    assert rows and all(r.suggested_cnae is not None for r in rows)
    assert {r.reason for r in rows} <= {"missing", "unknown"}


def test_suggestions_for_unseen_companies_are_mostly_right(spark, sf01):
    rows = suggestions.industry_code_suggestion_accuracy(spark, sf01).collect()
    assert len(rows) > 500 and all(r.registro % 5 == 0 and r.suggested for r in rows)
    assert sum(r.suggested == r.cnae_subclasse for r in rows) >= 0.7 * len(rows)


def test_writing_of_a_name_changes_no_suggestion(spark):
    """Made-up names."""
    known = spark.createDataFrame([("A",), ("B",)], "subclasse2 string")
    rows = [(1, "Café Açaí", "A"), (2, "Motor Forte", "B"), (3, "Motor", "B"), (5, "CAFE ACAI", "A"),
            (10, "  cafe\u0301 ac\u0327ai\u0301 ", "B"), (15, None, "A"), (20, "Café", "not a code")]
    checked = spark.createDataFrame(rows, "registro long, empresa string, cnae_subclasse string")
    got = {r.registro: r.suggested for r in suggestions.held_out_suggestions(checked, known).collect()}
    assert got == {5: "A", 10: "A", 15: "B"}


def test_common_words_make_no_row_for_each_name_and_code(spark):
    """Made-up names that all share a word which every code knows."""
    rows = [(str(i), f"Comum Palavra{i % 40}", f"C{i % 40:02d}") for i in range(400)]
    model = suggestions.train(spark.createDataFrame(rows, "cnpj string, empresa string, code string"))
    found = suggestions.predict(model, spark.createDataFrame([(f"Comum Palavra{i} Nova{i}",) for i in range(40)], "empresa string"))
    assert {r.empresa: r.code for r in found.collect()} == {f"Comum Palavra{i} Nova{i}": f"C{i:02d}" for i in range(40)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Names meet the model in groups; no join pairs each with its codes.
    assert "CoGroup" in plan
