"""Split CSV text lines into fields with JVM-side expressions.

Landing files are UTF-8, comma-separated, with optional double quotes around a
field; a doubled quote inside a quoted field is one quote and commas inside
quotes do not split. Nothing is trimmed.

Spark's CSV reader needs a fixed schema and can hide ragged rows when columns
are pruned, so lines are read as text and split here: one regular expression
extracts every field (quoted or not), and a ``transform`` removes the quotes.
The field count is then simply the array size, which is what decides whether a
line fits its target table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.functions.parsing import NULL_TOKENS

# Each match is a comma followed by one field: either a complete quoted field
# that ends at a comma or the end of the line, or any run of non-commas. The
# line is prefixed with a comma so every field, even an empty one, starts a match.
# The repeats never give back what they took, so a field of any length needs no
# stack to match.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED_FIELD = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def _unquote(x: Column) -> Column:
    inner = x.substr(F.lit(2), F.length(x) - 2)
    return F.when(x.rlike(QUOTED_FIELD), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def null_tokens_to_null(x: Column) -> Column:
    """NULL when the value is one of the NULL tokens, else the value."""
    return F.when(~x.isin(*NULL_TOKENS), x)


def raw_csv_fields(line: Column | str) -> Column:
    """Fields of a CSV line as they appear, quotes still on."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def csv_fields(line: Column | str, null_tokens: bool = True) -> Column:
    """Fields of a CSV line, unquoted, with NULL tokens turned into NULL."""
    fields = F.transform(raw_csv_fields(line), _unquote)
    if null_tokens:
        fields = F.transform(fields, null_tokens_to_null)
    return fields
