"""Field access on raw tracking lines and event records.

A tracking line is a comma-separated record with no quoting rules: a comma
inside double quotes still splits.  Fields are numbered from 1.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event table name and the case-sensitive marker text that routes a raw line to it.
EVENT_MARKERS = (
    ("view", "ProductDetailPageViewEvent"),
    ("addtocart", "AddToCartEvent"),
)
MARKER_OF = dict(EVENT_MARKERS)

# A routed line needs at least this many fields to be stored.
MIN_FIELDS = 15
# 1-based positions of the key part, user, product and c code in a raw line.
KEY_FIELD, USER_FIELD, PRODUCT_FIELD, C_FIELD = 3, 5, 9, 15
# A user id is 1 to this many ASCII digits, so it fits a signed 64-bit integer.
MAX_USER_DIGITS = 18
# Byte-order mark that may open the first record of a CSV load.
BOM = "\ufeff"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """All comma-separated fields of a line, empty ones and trailing ones kept."""
    return F.split(col_of(line), ",", -1)


def with_fields(df, line="line", name: str = "_f"):
    """Add the split fields of ``line`` as column ``name``, computed once per row.

    The split goes through a one-element generator, so later filters on the
    fields read the column instead of repeating the split in every condition.
    """
    return df.select("*", F.inline(F.array(F.struct(split_fields(line).alias(name)))))


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, null when the record is shorter."""
    return F.try_element_at(fields, F.lit(position))


def n_fields(line) -> Column:
    """Number of comma-separated fields: commas plus one (an empty line has one)."""
    line = col_of(line)
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1).cast("int")


def has_marker(line, event_type: str) -> Column:
    return col_of(line).contains(MARKER_OF[event_type])


def routed_types(line, markers=EVENT_MARKERS) -> Column:
    """Array of the event types whose marker the line contains (may be empty)."""
    line = col_of(line)
    candidates = F.array(*[F.when(line.contains(marker), F.lit(name)) for name, marker in markers])
    return F.filter(candidates, lambda t: t.isNotNull())


def is_routed(line, markers=EVENT_MARKERS) -> Column:
    line = col_of(line)
    cond = None
    for _, marker in markers:
        cond = line.contains(marker) if cond is None else (cond | line.contains(marker))
    return cond


def user_digits_ok(user) -> Column:
    """True when the text is 1 to 18 ASCII digits (no sign, no spaces)."""
    user = col_of(user)
    return F.coalesce(F.length(user).between(1, MAX_USER_DIGITS) & ~user.rlike("[^0-9]"), F.lit(False))


def parse_user(user) -> Column:
    """User id text to BIGINT (leading zeros drop); null when not 1 to 18 digits."""
    user = col_of(user)
    return F.when(user_digits_ok(user), user.try_cast("bigint"))


def names_user(user, user_ids: Iterable[int]) -> Column:
    """True when the text is one of these ids: spaces around it and leading zeros don't matter."""
    digits = F.regexp_replace(F.trim(col_of(user)), "^0+(?=[0-9])", "")
    return digits.isin([str(i) for i in user_ids])


def product_ok(product) -> Column:
    """A product code is kept exactly as written, but must be non-empty."""
    product = col_of(product)
    return F.coalesce(product != F.lit(""), F.lit(False))


def strip_bom(record) -> Column:
    """Remove one leading byte-order mark."""
    record = col_of(record)
    return F.when(record.startswith(BOM), F.substring(record, 2, 1 << 30)).otherwise(record)


def event_key(fields: Column) -> Column:
    """Row key of a stored event: fields 3, 5, 9 and 15 joined by '_'."""
    return F.concat_ws("_", *[field(fields, p) for p in (KEY_FIELD, USER_FIELD, PRODUCT_FIELD, C_FIELD)])
