"""Label normalisation, name matching and number formatting."""

from __future__ import annotations

import re
import unicodedata
from string import Formatter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's `trim` removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# No character beyond Unicode's first three planes has a canonical decomposition.
_DECOMPOSABLE_CODE_POINTS = range(0x30000)
# Translation table that removes the Unicode Combining Diacritical Marks block.
_STRIP_ACCENTS_TABLE = dict.fromkeys(range(0x300, 0x370))


def normalised_label(label: Column | str) -> Column:
    """Trim leading and trailing whitespace from a label and convert it to upper case."""
    text = F.col(label) if isinstance(label, str) else label
    # Trimming by a set of characters is slow, and most labels begin and end in visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.upper(
        F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))
    )


def starts_with_letter(name: Column | str, letter: str) -> Column:
    """Check whether a name starts with the given letter, ignoring case and accents."""
    if len(unicodedata.normalize("NFC", letter)) != 1:
        raise ValueError(f"expected a single letter, got {letter!r}")
    base = _base_letter(letter)
    case_variants = {base, base.lower(), base.upper()}
    initials = [
        char
        for char in map(chr, _DECOMPOSABLE_CODE_POINTS)
        if _base_letter(char) in case_variants
    ]
    return F.substring(name, 1, 1).isin(initials)


def _base_letter(char: str) -> str:
    return unicodedata.normalize("NFD", char)[0]


def folded(text: str) -> str:
    """Normalise a string to match the store's collation: apply NFD, strip accents and convert to lower case."""
    return unicodedata.normalize("NFD", text).translate(_STRIP_ACCENTS_TABLE).lower()


def fold_text_column(text: Column) -> Column:
    """Apply `folded` to a column. Spark has no Unicode decomposition, so non-ASCII values use a Python UDF."""

    @F.arrow_udf("string")
    def fold_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        return pa.array(map(folded, encoded.dictionary.to_pylist()), pa.string()).take(
            encoded.indices
        )

    return F.coalesce(
        fold_batch(
            F.when(F.octet_length(text) > F.length(text), F.make_valid_utf8(text))
        ),
        F.lower(text),
    )


def matches_wildcards(text: Column, pattern: str) -> Column:
    """Check whether an entire string matches a LIKE pattern.

    `%` matches any sequence of characters, `_` matches one character, and a backslash escapes the next character.
    """

    def normalise_escape(match: re.Match) -> str:
        literal = match[1] or "\\"
        return f"\\{literal}" if literal in "\\%_" else literal

    return text.like(re.sub(r"\\(.?)", normalise_escape, pattern, flags=re.DOTALL))


def formatted(number: Column, pattern: str) -> Column:
    """Format a number with a `java.text.DecimalFormat` pattern."""
    return F.call_function("format_number", number, F.lit(pattern))


def money_text(amount: Column, places: int = 2) -> Column:
    """An amount like `INR 1,234,567.80`. Round it first: formatting alone sends halves to the even digit."""
    return F.concat(F.lit("INR "), F.format_number(amount, places))


def rate_text(rate: Column) -> Column:
    """Format a percentage, e.g. `7.0%`. A second decimal place is shown when present, to avoid losing precision."""
    return F.concat(formatted(rate, "0.0#"), F.lit("%"))


def short_number(number: Column) -> Column:
    """Format a number to two decimal places without trailing zeros, e.g. `12.30` as `12.3` and `100.00` as `100`."""
    return formatted(number, "0.##")


def format_signed(number: Column, places: int) -> Column:
    """Format a number with an explicit sign, e.g. `+0.250`, keeping the sign of the unrounded value."""
    return F.when(number.isNotNull(), F.format_string(f"%+.{places}f", number))


def fill_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name.

    The result is null if any substituted value is null.
    """
    parts: list[Column | str] = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values.get(name, name))
    return F.concat(*parts)
