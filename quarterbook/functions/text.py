"""Text column expressions: folding names for matching, alias rules, labels.

Everything here is a built-in Spark expression (``translate``,
``regexp_replace``, ``upper``, ``when``), so it runs inside whole-stage codegen
on the executors; no Python runs per row.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typographic apostrophe folded to the ASCII one before matching names.
APOSTROPHES = {"’": "'"}

# Alias rules applied, in this order, to folded municipality names. A rule
# replaces the WHOLE value when any of its fragments occurs in it.
COMPANY_MUNICIPALITY_ALIASES = (
    (("MOGI-GUACU",), "MOGI GUACU"),
    (("FORTALEZA DO TABOCAO",), "TABOCAO"),
)
UNIT_MUNICIPALITY_ALIASES = (
    (("BARRA DA TIJUCA", "BOTAFOGO"), "RIO DE JANEIRO"),
)

# Labels of the institution-type rule.
PRIVATE_LABEL = "Privada"
PUBLIC_LABEL = "Pública"
PRIVATE_MARKERS = ("Privada", "Privado")


@functools.lru_cache(maxsize=1)
def _decomposition_table() -> tuple[str, str]:
    """Every precomposed BMP character whose canonical decomposition is one base
    character plus combining marks, paired with that base character."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    for before, after in APOSTROPHES.items():
        src.append(before)
        dst.append(after)
    return "".join(src), "".join(dst)


def strip_marks(col: Column) -> Column:
    """Removes accents: precomposed letters become their base letter and any
    combining mark (as in decomposed, NFD text) is deleted."""
    src, dst = _decomposition_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}", "")


def fold(col: Column) -> Column:
    """Matching form of a name: accents removed (whatever the Unicode form), the
    typographic apostrophe made ASCII, upper case. Blanks are kept.

    Upper-casing follows the JVM's Unicode tables, which for a few rare letters
    outside Latin-1 and Latin Extended-A may be newer than other tools'.
    """
    return F.upper(strip_marks(col))


def apply_aliases(col: Column, rules: Sequence[tuple[Iterable[str], str]]) -> Column:
    """Applies alias rules in order; a rule whose fragment occurs in the value
    replaces the whole value. Null stays null."""
    out = col
    for fragments, replacement in rules:
        hit = functools.reduce(lambda a, b: a | b, [out.contains(f) for f in fragments])
        out = F.when(hit, F.lit(replacement)).otherwise(out)
    return out


def institution_type(col: Column, markers: Sequence[str] = PRIVATE_MARKERS,
                     private: str = PRIVATE_LABEL, public: str = PUBLIC_LABEL,
                     on_null: str = PRIVATE_LABEL) -> Column:
    """Private/public label: private when the type text contains a marker
    (case-sensitive); a missing type counts as private, as the published
    reports have always labelled it."""
    hit = functools.reduce(lambda a, b: a | b, [col.contains(m) for m in markers])
    return F.when(col.isNull(), F.lit(on_null)).when(hit, F.lit(private)).otherwise(F.lit(public))


def split_list(col: Column, separator: str = "; ") -> Column:
    """Splits a joined list on the exact separator; null stays null."""
    return F.split(col, _regex_quote(separator))


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def ascii_name(name: str) -> str:
    """Column name with every non-ASCII character deleted (not transliterated)."""
    return name.encode("ascii", "ignore").decode("ascii")
