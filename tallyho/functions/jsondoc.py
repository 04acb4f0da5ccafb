"""JSON document checks and field access.

Validity follows RFC 8259: one JSON value, optionally surrounded by white
space; duplicate object keys are allowed. Spark's own parsers are lenient in
ways that matter here (``get_json_object`` accepts single quotes and returns
NULL on malformed text; ``try_parse_json`` accepts text after the value and,
by default, rejects duplicate keys), so validity is decided by Python's strict
parser in an Arrow-batched pandas UDF. Field extraction stays in the JVM and is
only applied to documents that passed the check.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def _json_checker():
    """Build the validity UDF.

    The checking function is a closure so that it is shipped to the Python
    workers by value: executors need only the standard library and pandas,
    not this package.
    """
    import json

    def reject_constant(name):
        raise ValueError(f"{name} is not JSON")

    def valid(text):
        try:
            json.loads(text, parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return False
        return True

    def check(texts: pd.Series) -> pd.Series:
        return texts.map(valid, na_action="ignore").astype("boolean")

    return F.pandas_udf(check, BooleanType())


_is_json = _json_checker()


def is_json(text: Column | str) -> Column:
    """TRUE for a valid JSON document, FALSE for invalid text, NULL for NULL.

    Invalid includes the empty string, text cut short, single quotes,
    trailing commas, NaN, a leading byte-order mark and text after the value.
    """
    return _is_json(F.col(text) if isinstance(text, str) else text)


def json_text(text: Column | str, path: str) -> Column:
    """The value at ``path`` as text: strings unescaped, other values as JSON.

    NULL when the path is absent or holds JSON null. Apply only to documents
    known to be valid (see :func:`is_json`).
    """
    return F.get_json_object(F.col(text) if isinstance(text, str) else text, path)


def valid_json_or_fail(text: Column | str, label: str) -> Column:
    """The text unchanged when it is valid JSON; otherwise the query fails."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.coalesce(is_json(c), F.lit(False)), c).otherwise(
        F.raise_error(F.lit(f"{label} is NULL or not valid JSON")))
