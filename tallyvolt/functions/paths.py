"""Column expressions for the file paths reported by Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, url_decode


def decode_uri_path(uri: Column) -> Column:
    """Percent-decode a URI, treating ``+`` as a literal rather than an encoded space."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
