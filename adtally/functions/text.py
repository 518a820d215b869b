"""Column expressions for trimming log fields and parsing numeric values."""

import math
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    least,
    lit,
    nullif,
    substring,
    translate,
    when,
)

# Characters up to and including U+0020 are trimmed. Other whitespace, such as U+00A0, is kept.
TRIM_CHARS = "".join(map(chr, range(0x21)))

_DEL_CHAR = "\x7f"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trimmed(text: Column) -> Column:
    """Trim `TRIM_CHARS` from both ends, converting null to an empty string."""
    text = coalesce(text, lit(""))
    # Few values are padded, and checking the first and last bytes is much cheaper than trimming.
    is_padded = (text < "!") | (substring(text.cast("binary"), -1, 1) < b"!")
    result = when(is_padded, btrim(text, lit(TRIM_CHARS))).otherwise(text)
    # Repeat the expression so subexpression elimination moves it into its own method. Inlining a
    # dozen of these makes the generated method too large to JIT-compile, halving stage throughput.
    return least(result, result)


def as_integer(text: Column) -> Column:
    """Parse trimmed, optionally signed ASCII digits as a 32-bit int; null if invalid."""
    # Failed casts are slow, so skip blanks and words. Reject a trailing DEL, which the cast ignores.
    is_candidate = text.between("+", ":") & ~text.endswith(_DEL_CHAR)
    return when(is_candidate, text.try_cast("int"))


def as_number(text: Column) -> Column:
    """Parse trimmed text in ASCII decimal notation as a double; null if invalid or not finite."""
    parsed = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
