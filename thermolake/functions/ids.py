"""Sensor ID functions, available both as column expressions and as SQL functions.

Each function is defined once, in SQL. Spark inlines SQL functions into the calling query, so they
need no Python worker and work in both batch and streaming queries. The column versions accept a
column name or SQL expression.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.columns import quote_sql_string

# The default multiplier and the offset used by id_hash, and the suffix appended by id_tagged.
HASH_FACTOR = 666
HASH_SHIFT = 1000
TAG_SUFFIX = "大力出奇迹！"

_LOW_32_BITS = 2**32 - 1


def id_hash(text: str, factor: int = HASH_FACTOR) -> Column:
    """Compute Java's ``text.hashCode() * factor - HASH_SHIFT`` as a signed 32-bit integer."""
    return F.expr(_hash_sql(text, str(factor)))


def id_tagged(text: str) -> Column:
    """Append ``TAG_SUFFIX`` to ``text``."""
    return F.expr(_tagged_sql(text))


def split_words(text: str, separator: str = "_") -> Column:
    """Split ``text`` on ``separator``, dropping trailing empty tokens.

    An empty string yields one empty token. A string of only separators yields an empty array.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.expr(_words_sql(text, quote_sql_string(separator)))


def utf16_length(text: str) -> Column:
    """Return the length of ``text`` in UTF-16 code units. A surrogate pair counts as two."""
    return F.expr(_utf16_length_sql(text))


def register_id_functions(spark: SparkSession) -> None:
    """Register the ID functions as temporary SQL functions in the session::

    SELECT id_hash(id, 666), id_tagged(id) FROM readings
    SELECT id, word, word_length FROM readings, LATERAL id_words(id, '_')
    """
    definitions = (
        f"""id_hash(text STRING, factor INT DEFAULT {HASH_FACTOR}) RETURNS INT
            RETURN {_hash_sql("text", "factor")}""",
        f"""id_tagged(text STRING) RETURNS STRING
            RETURN {_tagged_sql("text")}""",
        f"""id_words(text STRING, separator STRING DEFAULT '_')
            RETURNS TABLE (word STRING, word_length INT)
            RETURN SELECT word, {_utf16_length_sql("word")}
                   FROM explode({_words_sql("text", "separator")}) AS pieces(word)""",
    )
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _hash_sql(text: str, factor: str) -> str:
    high_surrogate = f"{0xD800} + shiftright(ascii(c) - {0x10000}, 10)"
    low_surrogate = f"{0xDC00} + (ascii(c) & {0x3FF})"
    unsigned_hash = f"""aggregate(split({text}, ''), 0L, (h, c) -> {_LOW_32_BITS} & if(
        octet_length(c) < 4,
        31 * h + ascii(c),
        31 * (31 * h + {high_surrogate}) + {low_surrogate}))"""
    return f"int(shiftright(shiftleft({unsigned_hash} * int({factor}) - {HASH_SHIFT}, 32), 32))"


def _tagged_sql(text: str) -> str:
    return f"concat({text}, {quote_sql_string(TAG_SUFFIX)})"


def _words_sql(text: str, separator: str) -> str:
    pattern = rf"regexp_replace({separator}, r'\p{{Punct}}', r'\\$0')"
    # Match and preserve inner separators so that trimming uses the same boundaries as split().
    trailing_or_inner = rf"concat('(?:', {pattern}, r')++\z|(', {pattern}, ')')"
    trimmed = f"regexp_replace({text}, {trailing_or_inner}, '$1')"
    return f"""CASE WHEN NOT endswith({text}, {separator}) THEN split({text}, {pattern})
                    WHEN {trimmed} = '' THEN array()
                    ELSE split({trimmed}, {pattern}) END"""


def _utf16_length_sql(text: str) -> str:
    return f"""if(octet_length({text}) = length({text}), octet_length({text}),
                  int(octet_length(encode({text}, 'UTF-16BE')) div 2))"""
