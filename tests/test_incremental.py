"""The incremental unit indicators: a batch adds to what earlier ones left."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarterbook.period import Period
from quarterbook.plans.series import SERIES_COLUMNS, unit_series
from quarterbook.sources.inputs import BRIDGE, FILINGS, PORTFOLIO, Inputs
from quarterbook.streaming import indicators

FIRST, LAST = Period.of("202303"), Period.of("202412")


def project(code: str, unit: str | None, contract: str, value: int) -> tuple:
    given = {"codigo_projeto": code, "unidade_embrapii": unit, "data_contrato": contract, "valor_embrapii": Decimal(value),
             "valor_empresa": Decimal(value), "valor_unidade_embrapii": Decimal(0), "valor_sebrae": Decimal(0)}
    return tuple(given.get(name) for name in PORTFOLIO.fieldNames())


def test_later_batches_add_to_the_series_without_reading_earlier_arrivals(spark, sf001, tmp_path, monkeypatch):
    """Projects, companies and filings are made up: P3 moves from unit B to A, and companies come back in later batches."""
    portfolio = spark.createDataFrame(
        [project("P1", "A", "10/01/2023", 5), project("P2", "A", "10/05/2023", 7), project("P3", "B", "10/02/2023", 9),
         project("P3", "A", "10/08/2023", 9), project("P4", "B", "01/07/2024", 2), project("P5", None, "01/07/2024", 2)],
        PORTFOLIO)
    bridge = [("P2", "c1", 1), ("P3", "c1", 2), ("P3", "c2", 3), ("P1", "c1", 4), ("P3", "c3", 5), ("P4", None, 6),
              ("P4", "c2", 7), ("P5", "c9", 8), ("P9", "c9", 9), ("P2", "c1", 10), ("P1", "c4", 11), ("P4", "c2", 12)]
    filings = [("P1", unit, dt.datetime(2023, month, 30, 12), dt.datetime(2024, 1, 1))
               for unit, month in (("A", 3), ("B", 6), ("A", 9), ("B", 1), ("A", 12), ("C", 5))]
    static = Inputs.read(spark, sf001).replace(portfolio=portfolio)
    state = str(tmp_path / "state")
    reads = []
    arrivals_of = indicators.arrivals_of
    monkeypatch.setattr(indicators, "arrivals_of", lambda *args: reads.append(args[2]) or arrivals_of(*args))

    def apply(start, batch: int) -> None:
        part = indicators.arrivals(spark.createDataFrame(bridge[batch * 4:batch * 4 + 4], BRIDGE),
                                   spark.createDataFrame(filings[batch * 2:batch * 2 + 2], FILINGS))
        start(part, batch)
        seen = static.replace(bridge=spark.createDataFrame(bridge[:batch * 4 + 4], BRIDGE),
                              filings=spark.createDataFrame(filings[:batch * 2 + 2], FILINGS))
        expected = unit_series(seen, FIRST, LAST).select(*SERIES_COLUMNS).collect()
        assert expected and sorted(indicators.read_history(spark, state).collect()) == sorted(expected)

    start = indicators.process_batch(static, state, FIRST, LAST)
    apply(start, 0)
    apply(start, 1)
    assert reads == [0]
    # After a restart, the first batch reads what had arrived before.
    apply(indicators.process_batch(static, state, FIRST, LAST), 2)
    assert reads == [0, 2]
