"""URL component extraction using simple string matching.

Logged URLs are often malformed, so these functions never fail, decode or trim. Matching is case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from tallypost.functions.arguments import ColumnLike, as_column
from tallypost.functions.text import empty_to_null

# Schemes to strip, in this order, wherever they occur in a URL.
WEB_SCHEMES = ("http://", "https://")
HOST_SCHEMES = ("android-app://", *WEB_SCHEMES)


def url_host(url: ColumnLike) -> Column:
    """Extract the host between the scheme and the path or query string, including any port."""
    return regexp_extract(_strip_schemes(HOST_SCHEMES, url), r"^[^/?]*", 0)


def url_path(url: ColumnLike) -> Column:
    """Extract the path between the first slash and the query string, without stripping fragments.

    If there is no slash, return an empty string for a URL with a query string, otherwise the whole schemeless URL.
    """
    stripped_url = _strip_schemes(WEB_SCHEMES, url)
    return (
        when(stripped_url.contains("/"), regexp_extract(stripped_url, r"/([^?]*)", 1))
        .when(stripped_url.contains("?"), lit(""))
        .otherwise(stripped_url)
    )


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract the value after the first ``name=``, or null if empty. Also matches parameters ending in ``name``."""
    after_name = split_part(as_column(url), lit(f"{name}="), lit(2))
    return empty_to_null(substring_index(after_name, "&", 1))


def _strip_schemes(schemes: Sequence[str], url: ColumnLike) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = replace(stripped_url, lit(scheme))
    return stripped_url
