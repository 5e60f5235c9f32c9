"""Parsing of CSV records with an unknown number of fields, which ``from_csv`` does not support.

A double quote is special only at the start of a field. Inside quotes, ``""`` is an escaped quote,
and commas and line breaks are literal. An unclosed quote extends to the end of the record.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT = r'(?:[^"]++|"")*+'
QUOTED_FIELD = rf'"{QUOTED_TEXT}"?'
_FIELD = rf"(?:{QUOTED_FIELD})?+[^,]*+"


def field_count(record: str) -> Column:
    """Count the fields in a record without splitting it."""
    return F.expr(
        f"""IF(contains({record}, '"'),
                         octet_length(regexp_replace(',' || {record}, r',{_FIELD}', ',')),
                         octet_length({record}) - octet_length(replace({record}, ',')) + 1)"""
    )


def split_fields(record: str) -> Column:
    """Split a record into an array of unquoted fields. Empty fields become null."""
    fields_sql = f"""IF(contains({record}, '"'),
                    regexp_extract_all(',' || {record}, r',({_FIELD})'),
                    split({record}, ','))"""
    return F.expr(f"""transform({fields_sql}, field -> CASE
        WHEN field IN ('', '"', r'""') THEN NULL
        WHEN NOT startswith(field, '"') THEN field
        WHEN locate('"', field, 2) = length(field) THEN substr(field, 2, length(field) - 2)
        ELSE replace(regexp_extract(field, r'^"({QUOTED_TEXT})'), r'""', '"')
             || regexp_replace(field, r'^{QUOTED_FIELD}', '')
    END)""")


def extract_fields_by_header(
    header_aliases: Mapping[str, Sequence[str]],
) -> dict[str, Column]:
    """Extract each column from ``cell_values`` using its first alias found in ``header_names``.

    Whole-stage codegen would fuse these lookups and the downstream parsing into one method too
    large to JIT-compile, which runs six times slower. Adding a lambda to the last lookup makes
    Spark compile this projection separately, in small methods.
    """
    exprs = {}
    for name, aliases in header_aliases.items():
        positions_sql = ", ".join(
            f"nullif(array_position(header_names, '{alias}'), 0)" for alias in aliases
        )
        exprs[name] = (
            f"try_element_at(cell_values, CAST(coalesce({positions_sql}) AS INT))"
        )
    last_column = next(reversed(exprs))
    exprs[last_column] = (
        f"IF(exists(array(true), kept -> kept), {exprs[last_column]}, NULL)"
    )
    return {name: F.expr(expr) for name, expr in exprs.items()}
