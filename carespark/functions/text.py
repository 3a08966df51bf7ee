"""String expressions, all JVM-side except the Unicode decomposition."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character that Python's str.isspace() accepts: the ASCII controls
# tab, LF, VT, FF, CR, the separators 0x1C-0x1F, space, NEL, no-break space,
# Ogham space mark, U+2000 to U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A split point before every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lower(c: Column | str) -> Column:
    return F.lower(_col(c))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that follows a non-letter, lower-case the rest.

    ``o'neil-smith`` gives ``O'Neil-Smith``; ``initcap`` would give ``O'neil-smith``.
    """
    pieces = F.split(_col(c), _WORD_START)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                   F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(_col(c).isNull(), None).otherwise(F.array_join(cased, ""))


def tokens(c: Column | str) -> Column:
    """Comma-separated items, stripped and lower-cased, blanks dropped.

    Repeats are kept; NULL text gives an empty list.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    cleaned = F.transform(parts, lambda p: F.lower(strip(p)))
    return F.filter(cleaned, lambda p: F.length(p) > 0)


def or_default(c: Column | str, default: str) -> Column:
    """The value, or ``default`` when it is NULL or the empty string."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def contains_any(c: Column | str, phrases: Iterable[str]) -> Column:
    """Whether the text holds any of the phrases as a substring."""
    return F.exists(F.array(*[F.lit(p) for p in phrases]), lambda p: F.contains(_col(c), p))


@F.pandas_udf(T.StringType())
def _ascii_fold(s: pd.Series) -> pd.Series:
    # Compatibility decomposition, then drop what is not ASCII.
    return s.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii")


def safe_filename(c: Column | str) -> Column:
    """A file name safe to store: ASCII letters, digits, ``_``, ``.`` and ``-``.

    Unicode is decomposed and folded to ASCII, path separators become spaces,
    whitespace runs become ``_``, other characters are removed, and ``.`` and
    ``_`` are trimmed from both ends.
    """
    folded = _ascii_fold(_col(c))
    spaced = F.regexp_replace(folded, r"[/\\]", " ")
    ws = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"
    joined = F.regexp_replace(F.regexp_replace(spaced, f"^{ws}+|{ws}+$", ""), f"{ws}+", "_")
    kept = F.regexp_replace(joined, r"[^A-Za-z0-9_.\-]", "")
    return F.btrim(kept, F.lit("._"))
