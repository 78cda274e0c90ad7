"""Column expressions for parsing URLs. All return an empty string for a null URL or one without `://`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.llm.words import ascii_lower

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, including any port or user, from the first `://` up to `/`, `?` or `#`."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path verbatim, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def url_section(url: Column | str) -> Column:
    """Extract the first directory of the path, or an empty string for a top-level page."""
    return F.regexp_extract(url_path(url), "^/([^/]*)/", 1)
