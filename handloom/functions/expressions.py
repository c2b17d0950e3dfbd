"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# White space stripped from form fields: Unicode white space plus the ASCII
# separators 0x1C-0x1F that Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(col_(c), _UPPER, _LOWER)


def strip_py(text: str | None) -> str:
    return (text or "").strip()


def text_match(c, q: str) -> Column:
    """``c LIKE '%q%'`` ignoring case for A-Z only.

    ``%`` and ``_`` in ``q`` stay wildcards; a backslash is literal.  NULL
    text never matches.
    """
    pattern = q.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return ascii_lower(c).like(f"%{pattern}%")


def clean_text(c) -> Column:
    """Strip surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col_(c), _STRIP, "")


def clean_email(c) -> Column:
    return F.lower(clean_text(c))


def full_name(first, last) -> Column:
    """``first || ' ' || last``: NULL when either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def image_url(c) -> Column:
    """Display URL: ``http...`` kept, else the file name below the uploads folder."""
    c = col_(c)
    return (F.when(c.startswith("http"), c)
            .otherwise(F.concat(F.lit("/static/uploads/products/"),
                                F.substring_index(c, "/", -1))))


def inventory_image(c) -> Column:
    """The inventory page's picture: a stored path or address as it is, a file name in the uploads folder."""
    c = F.when(col_(c) == "", None).otherwise(col_(c))
    kept = c.startswith("static/") | c.startswith("http")
    return F.when(kept, c).otherwise(F.concat(F.lit("static/uploads/products/"),
                                              F.coalesce(c, F.lit("default.png"))))


def effective_price(final, estimate) -> Column:
    """The final price unless it is NULL or 0, else the estimate."""
    final = col_(final)
    return F.when(final.isNull() | (final == 0), col_(estimate)).otherwise(final)


def line_amount(price, qty) -> Column:
    """``price x quantity`` as an exact decimal."""
    return col_(price) * col_(qty)


def to_paise(amount) -> Column:
    """Amount in paise, truncated toward zero from the exact decimal."""
    return (col_(amount) * F.lit(100)).cast("long")


def mean_rating(total, n) -> Column:
    """Exact mean ``total / n`` rounded half to even at one decimal, 0.0 when n = 0.

    Done in integers: ``q = floor(10 t / n)`` with remainder ``r``; round up
    when ``2r > n``, or when ``2r = n`` and ``q`` is odd.
    """
    t10 = col_(total).cast("long") * F.lit(10)
    n = col_(n).cast("long")
    q = F.floor(t10 / n).cast("long")
    r = t10 - q * n
    up = (r * 2 > n) | ((r * 2 == n) & (F.pmod(q, F.lit(2)) == 1))
    tenths = q + F.when(up, 1).otherwise(0)
    return (F.when(n > 0, tenths.cast("decimal(20,0)") / F.lit(10))
            .otherwise(F.lit(0))).cast("decimal(3,1)")


def stars(avg) -> Column:
    """Whole stars: the mean truncated."""
    return F.floor(col_(avg)).cast("int")


def month_of(ts) -> Column:
    return F.date_format(col_(ts), "yyyy-MM")


def day_of(ts) -> Column:
    return F.to_date(col_(ts))


_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_money(text) -> Column:
    """A text holding one decimal number, rounded half to even to cents; else NULL."""
    text = col_(text)
    exact = F.trim(text).try_cast("decimal(38,8)")
    rounded = F.bround(exact, 2).try_cast(MONEY)
    return F.when(text.rlike(_DECIMAL_TEXT), rounded)


def parse_int(text) -> Column:
    """A text holding one integer (sign and surrounding blanks allowed); else NULL."""
    text = col_(text)
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("int"))


def is_int_text(text) -> Column:
    return col_(text).rlike(_INTEGER_TEXT)


def join_addons(arr) -> Column:
    return F.array_join(col_(arr), ", ")


def is_paid(method, payment_id) -> Column:
    """Paid online: method ``razorpay`` with a payment id."""
    return (col_(method) == "razorpay") & col_(payment_id).isNotNull()


def coalesce_false(c) -> Column:
    return F.coalesce(col_(c), F.lit(False))


def request_label(status) -> Column:
    s = col_(status)
    return (F.when(s == "accepted", F.lit("Approved"))
            .when(s == "ordered", F.lit("Paid & Confirmed"))
            .otherwise(s))


def urgency_label(urgency) -> Column:
    number = clean_text(urgency).try_cast("double")
    return F.when(number > 0, F.lit("Rush")).otherwise(F.lit("Standard"))


def money_text(amount) -> Column:
    """``₹ 1,234.50``: grouped thousands and two decimals."""
    return F.concat(F.lit("₹ "), F.format_number(col_(amount), 2))


def preview(c, n: int = 80) -> Column:
    """The first n characters and ``...`` when longer; NULL for NULL or empty text."""
    c = col_(c)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
            .when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit("...")))
            .otherwise(c))


def status_text(c) -> Column:
    return F.initcap(col_(c))
