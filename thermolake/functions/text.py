"""Column expressions for formatting readings and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName

# The prefix of a record string, as in SensorReading(s1,1741572007,21.5).
RECORD_NAME = "SensorReading"

BYTE_ORDER_MARK = "\ufeff"


def format_decimal(col: ColumnOrName) -> Column:
    """Format a double as the shortest decimal string that round-trips: 21.0, 4.0E-4, 1.25E7.

    Before Java 19, casting to string produces extra digits for some values (2e23 becomes
    1.9999999999999998E23), so this uses the formatter from Jackson, which ships with Spark.
    """
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    formatted = F.java_method(formatter_class, F.lit("toString"), col, F.lit(True))
    return F.when(F.isnotnull(col), formatted)


def format_reading_line(delimiter: str) -> Column:
    """Join a reading's ID, epoch seconds and temperature with ``delimiter``, without quoting."""
    epoch_str = F.col("epoch_s").cast("string")
    return F.concat_ws(delimiter, "id", epoch_str, format_decimal("temperature"))


def format_record_string() -> Column:
    """Format a reading as ``SensorReading(id,epoch_s,temperature)``."""
    return F.concat(F.lit(f"{RECORD_NAME}("), format_reading_line(","), F.lit(")"))


def characters(text: ColumnOrName) -> Column:
    """Split ``text`` into Unicode code points. An empty string yields one empty token."""
    return F.split(text, "")


def words(text: ColumnOrName) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")
