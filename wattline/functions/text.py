"""Text expressions for meter labels, codes and names.

Everything here is a native Spark column expression (no Python UDF), so it stays inside
whole-stage code generation. White space and word classes are Unicode-aware: ``(?U)`` makes
``\\s`` match the no-break space, and word characters are Unicode letters, digits and ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"(?U)\s+"
NON_WORD = r"[^\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def _keep_first_spelling(tokens: Column) -> Column:
    lowered = F.transform(tokens, lambda t: F.lower(t))
    kept = F.filter(tokens, lambda t, i: F.array_position(lowered, F.lower(t)) == i + 1)
    return F.array_join(kept, " ")


def dedupe_words(c) -> Column:
    """Split on runs of white space and keep the first spelling of each word, ignoring case.

    Leading or trailing white space yields an empty edge word, kept once like any word.
    """
    return _keep_first_spelling(F.split(_col(c), WHITE_SPACE, -1))


def dedupe_tokens(c) -> Column:
    """As ``dedupe_words`` but split on runs of non-word characters (punctuation included)."""
    return _keep_first_spelling(F.split(_col(c), NON_WORD, -1))


def strip_parenthetical(c) -> Column:
    """Remove innermost ``(...)`` groups in one left-to-right pass; outer groups survive."""
    return F.regexp_replace(_col(c), r"\([^()]*\)", "")


def clean_label(c, part: int) -> Column:
    """Reduce a prefixed meter label to a bare substation name.

    Takes the ``part``-th ``|``-separated piece (0: drops ``Import``/``Export``; 1: drops
    ``Fase``), removes every ``at `` substring, collapses white space, strips innermost
    parentheses and de-duplicates word tokens. Each step is followed by a Unicode trim.
    """
    x = trim_unicode(F.get(F.split(_col(c), r"\|", -1), part))
    noise = ["Import", "Export"] if part == 0 else ["Fase"]
    for word in noise:
        x = F.replace(x, F.lit(word), F.lit(""))
    x = trim_unicode(x)
    x = trim_unicode(F.replace(x, F.lit("at "), F.lit("")))
    x = trim_unicode(F.regexp_replace(x, WHITE_SPACE, " "))
    x = trim_unicode(strip_parenthetical(x))
    return trim_unicode(dedupe_tokens(x))


def drop_last_token(c, sep: str = " ") -> Column:
    """Remove the last ``sep``-separated token and the separator before it; '' if there is none.

    Turns a full name such as ``SE North 138kV`` into the region name ``SE North``.
    """
    col = _col(c)
    esc = "\\" + sep if not sep.isalnum() else sep
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.instr(col, sep) > 0, F.regexp_replace(col, f"{esc}[^{esc}]*$", ""))
            .otherwise(F.lit("")))


def feed_from_file(c) -> Column:
    """Feed name of a reading file: the name split on ``_`` without its last two parts."""
    name = _col(c)
    last_two = F.substring_index(name, "_", -2)
    return (F.when(name.isNull(), F.lit(None).cast("string"))
            .when(last_two != name, F.left(name, F.length(name) - F.length(last_two) - 1))
            .otherwise(F.lit("")))
