"""Hash keys and change digests, as Spark column expressions.

All hashes are lower-case hex MD5 of the UTF-8 bytes of the text as given: no
trimming, case folding or Unicode normalisation, so two spellings of an id are
two keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text hashed in place of a missing id, so every row gets a key.
UNKNOWN_KEY_TEXT = "UNKNOWN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: str | Column) -> Column:
    """MD5 of the id; null stays null."""
    return F.md5(_col(c).cast("string"))


def null_safe_hash_key(c: str | Column, unknown: str = UNKNOWN_KEY_TEXT) -> Column:
    """MD5 of the id, or of ``unknown`` when the id is null; never null."""
    return F.md5(F.coalesce(_col(c).cast("string"), F.lit(unknown)))


def plain_number_text(c: str | Column) -> Column:
    """Render a double as the shortest decimal that reads back as the same value,
    in plain notation and without a trailing ``.0``: 100.0 gives ``100`` and
    15000000.25 gives ``15000000.25``.

    Spark prints doubles with Java's shortest-digits rule but switches to
    scientific notation outside [1e-3, 1e7); the digits are kept and only the
    decimal point is moved, so no precision is lost.
    """
    s = _col(c).cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    frac_part = F.substring_index(unsigned, ".", -1)
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exponent
    n = F.length(digits)
    expanded = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n - point)))
    )
    trimmed = F.regexp_replace(F.regexp_replace(expanded, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    plain = F.when(negative, F.concat(F.lit("-"), trimmed)).otherwise(trimmed)
    simple = F.regexp_replace(s, r"\.0$", "")
    return F.when(F.instr(s, "E") == 0, simple).otherwise(plain)


def digest_text(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Text of one attribute inside a concatenated digest: doubles in plain
    shortest notation, flags as ``true``/``false``, null as empty text."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = plain_number_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def hashdiff(columns: list[tuple[str, T.DataType]], encoding: str = "concat") -> Column:
    """Change digest of attributes, in the given order.

    ``concat`` joins the attribute texts with no separator and null as empty
    text, so ('Ann', 'aa@x') and ('Anna', 'a@x') collide and null equals ''.
    ``json`` hashes a JSON array of the values, which keeps field boundaries
    and tells null from empty text.
    """
    if encoding == "concat":
        return F.md5(F.concat(*[digest_text(name, dtype) for name, dtype in columns]))
    if encoding == "json":
        return F.md5(F.to_json(F.array(*[F.col(name).cast("string") for name, _ in columns])))
    raise ValueError(f"unknown hashdiff encoding: {encoding}")
