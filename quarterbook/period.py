"""Reporting periods: a quarter, its cut-off and its generation date."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quarter the programme's published series currently ends with.
DEFAULT_DT_REF = "202409"


def _parse_dmy(text: str) -> dt.date:
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"period date {text!r} is not a dd/mm/yyyy date") from exc


@dataclass(frozen=True)
class Period:
    """One reporting quarter.

    ``dt_ref`` is the ``yyyyMM`` label of the quarter's last month, ``start`` and
    ``end`` its first and last days (``end`` is the cut-off, inclusive at
    midnight) and ``generated`` the day the reports are generated: the 5th day of
    the second month after the quarter ends.
    """

    dt_ref: str
    start: dt.date
    end: dt.date
    generated: dt.date

    def __post_init__(self):
        if not re.fullmatch(r"[0-9]{6}", self.dt_ref or ""):
            raise ValueError(f"dt_ref {self.dt_ref!r} is not a yyyyMM label")
        if not self.start <= self.end:
            raise ValueError(f"period starts {self.start} after it ends {self.end}")

    @classmethod
    def of(cls, dt_ref: str | int) -> "Period":
        """The quarter whose last month is ``dt_ref`` (``yyyyMM``, month 3, 6, 9 or 12)."""
        label = str(dt_ref)
        if not re.fullmatch(r"[0-9]{4}(03|06|09|12)", label):
            raise ValueError(f"dt_ref {label!r} is not the yyyyMM label of a quarter's last month")
        year, month = int(label[:4]), int(label[4:])
        start = dt.date(year, month - 2, 1)
        end = _month_end(year, month)
        gen_year, gen_month = (year, month + 2) if month <= 10 else (year + 1, month + 2 - 12)
        return cls(label, start, end, dt.date(gen_year, gen_month, 5))

    @classmethod
    def from_text(cls, dt_ref: str, start: str, end: str, generated: str) -> "Period":
        """A period from ``dd/mm/yyyy`` strings; any unparseable date is refused."""
        return cls(str(dt_ref), _parse_dmy(start), _parse_dmy(end), _parse_dmy(generated))

    @classmethod
    def quarters(cls, first: str, last: str) -> list["Period"]:
        """Every quarter from ``first`` to ``last`` inclusive (``yyyyMM`` labels)."""
        out, current = [], cls.of(first)
        stop = cls.of(last)
        while current.end <= stop.end:
            out.append(current)
            nxt = current.end + dt.timedelta(days=1)
            current = cls.of(f"{nxt.year}{nxt.month + 2:02d}")
        return out

    # Column helpers -----------------------------------------------------------
    def end_ts(self) -> Column:
        """Midnight of the cut-off day, as timestamp_ntz."""
        return F.lit(self.end).cast("timestamp_ntz")

    def start_ts(self) -> Column:
        return F.lit(self.start).cast("timestamp_ntz")

    def stamp(self) -> dict[str, Column]:
        """The two constant columns every published report starts with."""
        return {"dt_ref": F.lit(self.dt_ref), "dt_geracao": F.lit(self.generated)}


def resolve_period(period: "Period | str | int | None") -> Period:
    """A period from a :class:`Period`, a ``yyyyMM`` label, or None for the default quarter."""
    if isinstance(period, Period):
        return period
    return Period.of(period or DEFAULT_DT_REF)


def _month_end(year: int, month: int) -> dt.date:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def quarter_label(ts: Column) -> Column:
    """``yyyyQn`` label of the calendar quarter holding a date or timestamp."""
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))
