"""Column expressions of the audit and its reports.

Every function returns a ``Column`` built from Spark's native functions, so the work stays in
whole-stage generated code and Parquet filters on plain columns still push down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces and the like included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_codes(*parts: str | Column) -> Column:
    """Concatenate codes without a separator; NULL as soon as one part is NULL."""
    return F.concat(*[col(p).cast("string") for p in parts])


def trade_key(prefix: str = "") -> Column:
    """Display key of a line: company, division, branch, invoice, segment, type and sequence."""
    names = ["company", "division", "branch", "invoice_no", "segment", "line_type", "seq"]
    return compose_codes(*[F.col(prefix + n) for n in names])


def status_label(code: str | Column) -> Column:
    """Status code to its label; unknown codes give NULL."""
    c = col(code)
    return (
        F.when(c == "P", "Pending")
        .when(c == "R", "Released")
        .when(c == "I", "Invoiced")
    )


def invoice_date(ymd: str | Column) -> Column:
    """An eight-digit ``yyyyMMdd`` integer as a date; 0, NULL, other widths and impossible days give NULL."""
    c = col(ymd)
    return F.when(
        c.between(10000000, 99999999), F.try_to_date(c.cast("string"), "yyyyMMdd")
    )


def rule_key(sale_cc: str | Column, unit_condition: str | Column) -> Column:
    """Family digit of the sale cost centre followed by the unit condition; NULL if either is missing."""
    cc = col(sale_cc)
    return F.when(F.length(cc) > 0, F.concat(F.substring(cc, 1, 1), col(unit_condition)))


def expected_account(account_prefix: str | Column, sale_cc: str | Column) -> Column:
    """Rule prefix (account and family digit) followed by the cost-centre suffix of the sale."""
    return F.concat(col(account_prefix), F.substring(col(sale_cc), 2, 2))


def split_account(account: str | Column) -> tuple[Column, Column]:
    """An eight-character account split into the five-character account and three-character cost centre."""
    a = col(account)
    return F.substring(a, 1, 5), F.substring(a, 6, 3)


def blank_or_null(c: str | Column) -> Column:
    """True when NULL or empty after removing trailing spaces."""
    x = col(c)
    return x.isNull() | (F.rtrim(x) == "")


def route_key(salesperson: str | Column, branch: str | Column, overrides: Iterable[str]) -> Column:
    """The salesperson (trailing spaces removed) when on the override list, else the branch."""
    sp = F.rtrim(col(salesperson))
    return F.when(sp.isin(list(overrides)), sp).otherwise(col(branch))


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def address_key(email: str | Column) -> Column:
    """Comparable form of an address: stripped and lower-cased (NULL stays NULL)."""
    return F.lower(strip_unicode(email))


def usable_address_key(email: str | Column) -> Column:
    """The address key, or NULL when it is empty or has no ``@``."""
    k = address_key(email)
    return F.when(F.contains(k, F.lit("@")), k)


def display_name(name: str | Column, fallback: str | Column) -> Column:
    """Name stripped of surrounding white space; a blank or NULL name falls back to ``fallback``."""
    n = strip_unicode(name)
    return F.coalesce(F.nullif(n, F.lit("")), col(fallback))


def normalise_status(status: str | Column) -> Column:
    """Trim, lower-case, ``_`` to ``-`` and fold runs of double spaces, so labels compare loosely."""
    s = F.translate(F.lower(strip_unicode(status)), "_", "-")
    return F.regexp_replace(s, "  +", " ")


def status_rank(status: str | Column, priority: Iterable[str]) -> Column:
    """Rank of a status for ordering: the first of ``priority`` ranks highest, unknown ones 0."""
    labels = [normalise_status(F.lit(p)) for p in priority]
    place = F.array_position(F.array(*labels).cast("array<string>"), normalise_status(status))
    return F.when(place > 0, len(labels) + 1 - place).otherwise(0).cast("int")


def status_color(status: str | Column, colors: Iterable[tuple[str, str]]) -> Column:
    """Row colour of a status; NULL (no style) when the status is not configured."""
    label = normalise_status(status)
    matches = [F.when(label == normalise_status(F.lit(name)), F.lit(colour)) for name, colour in colors]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def html_escape(c: str | Column) -> Column:
    """Escape ``& < > " '`` for HTML text, ampersand first."""
    x = col(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    x = F.replace(x, F.lit('"'), F.lit("&quot;"))
    return F.replace(x, F.lit("'"), F.lit("&#x27;"))


def cell_text(c: str | Column, dtype: str) -> Column:
    """A value as cell text: dates ``yyyy-MM-dd``, numbers in decimal, NULL as empty, escaped."""
    x = col(c)
    text = F.date_format(x, "yyyy-MM-dd") if dtype == "date" else x.cast("string")
    return html_escape(F.coalesce(text, F.lit("")))
