"""Column expressions for text: stripping, term extraction, normalization.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A term is a maximal run of Unicode letters and digits (categories L and N).
#: Everything else (marks, punctuation, symbols, emoji, spaces) separates terms.
TERM_PATTERN = r"[\p{L}\p{N}]+"

#: Code points U+0000..U+0020 at either end of a string, the set that Java's
#: String.trim removes (spaces, tabs, CR, LF and other controls).
#: ``\z`` is the very end; ``$`` would also match before a final line break.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

#: Any run of Unicode White_Space, no-break space included.
_WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"

#: One Han-script code point.
HAN_PATTERN = r"\p{IsHan}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove code points up to U+0020 from both ends (Java ``trim`` rules)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def terms(c: Column | str) -> Column:
    """The ordered array of terms of a text; a null text has no terms.

    Lower-cases with full Unicode case mapping and no other normalization,
    then keeps every maximal run of letters and digits.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(TERM_PATTERN), 0)


def term_counts(c: Column | str) -> Column:
    """The distinct terms of a text with their numbers of occurrences, as an array of
    ``(term, tf)``. Counting within the row needs no grouping of term occurrences."""
    def ends(ordered: Column) -> Column:
        """One after the last place of each term."""
        return F.array_compact(F.transform(ordered, lambda term, at: F.when(
            F.coalesce(F.get(ordered, at + 1) != term, F.lit(True)), at + 1)))

    def count(ordered: Column) -> Column:
        return _with(ends(ordered), lambda end: F.transform(end, lambda to, which: F.struct(
            F.get(ordered, to - 1).alias("term"),
            (to - F.coalesce(F.get(end, which - 1), F.lit(0))).cast("long").alias("tf"))))

    return _with(F.sort_array(terms(c)), count)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def has_han(c: Column | str) -> Column:
    """True when the string holds at least one Han-script character."""
    return _col(c).rlike(HAN_PATTERN)


def normalize_spacing(c: Column | str) -> Column:
    """Lower-case, collapse white-space runs to one space, strip the ends."""
    collapsed = F.regexp_replace(F.lower(_col(c)), _WHITE_SPACE_RUN, " ")
    return F.trim(collapsed)
