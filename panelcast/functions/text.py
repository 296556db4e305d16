"""Column expressions that parse and normalise raw report text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import CLASS_RULES

# Month text: one or two digit month 1-12, a slash and a four-digit year.
_MONTH_TEXT = r"^(0?[1-9]|1[0-2])/[0-9]{4}\z"
# Decimal number: sign, digits with optional fraction or a bare fraction,
# and an optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode white-space characters (the White_Space property), for trimming.
UNICODE_WS = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004"
              "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``btrim`` with an explicit character set needs no regular expression.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WS))


def normalize_key(c: str | Column) -> Column:
    """Upper-case and trim a key; empty text and null give null."""
    v = F.upper(strip_ws(c))
    return F.when(v != F.lit(""), v)


def parse_month(c: str | Column) -> Column:
    """``M/YYYY`` or ``MM/YYYY`` text to the first day of that month, else null."""
    t = _col(c)
    return F.when(
        t.rlike(_MONTH_TEXT),
        F.make_date(
            F.substring(t, -4, 4).cast("int"), F.substring_index(t, "/", 1).cast("int"), F.lit(1)
        ),
    )


def coerce_numeric(c: str | Column) -> Column:
    """Trimmed decimal text to double; NaN, inf, commas and words give null.

    Only text that is no number as it stands needs trimming.
    """
    t = _col(c)
    bare = strip_ws(t)
    return F.when(t.rlike(_NUMBER_TEXT), t.cast("double")).when(bare.rlike(_NUMBER_TEXT), bare.cast("double"))


# Upper-case accented letters and their unaccented forms, for optional folding.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"


def fold_accents(c: Column) -> Column:
    """Replace accented upper-case letters by their plain forms."""
    return F.translate(c, _ACCENTED, _PLAIN)


def _class_match(up: Column, terms: Sequence[str], fold: bool = False) -> Column:
    cond = None
    for term in terms:
        t = term.translate(str.maketrans(_ACCENTED, _PLAIN)) if fold else term
        hit = up.contains(F.lit(t))
        cond = hit if cond is None else (cond | hit)
    return cond


def classify(
    c: str | Column,
    rules: Sequence[tuple[str, Sequence[str]]] = CLASS_RULES,
    last_match: bool = True,
    fold: bool = False,
) -> Column:
    """Class of a free-text category by literal upper-case substring rules.

    With ``last_match`` the last matching class in rule order wins, otherwise
    the first one does.  Null text and text matching no rule give null.
    Matching is accent-sensitive unless ``fold`` removes accents from both
    the text and the terms.
    """
    up = F.upper(_col(c))
    return class_of_upper(fold_accents(up) if fold else up, rules, last_match, fold)


def class_of_upper(
    up: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = CLASS_RULES,
    last_match: bool = True,
    fold: bool = False,
) -> Column:
    """:func:`classify` for text that is already in upper case (and folded, with ``fold``)."""
    ordered = list(reversed(rules)) if last_match else list(rules)
    expr = None
    for cls, terms in ordered:
        cond = _class_match(up, terms, fold)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr


def scenario_key(*keys: str | Column) -> Column:
    """Display label of a series: its key values joined by an underscore."""
    return F.concat_ws("_", *[_col(k) for k in keys])
