"""Extract the host, domain and suffix from a URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# A top-level domain, or a common country-code second-level domain such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gob|gouv|gov|net|org)\.[a-z]{2}|[^.]+)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def extract_suffix(host: Column) -> Column:
    """``co.uk`` for ``www.example.co.uk``; empty for a name without a dot."""
    return F.regexp_extract(host, rf"\.({_SUFFIX})$", 1)


def extract_domain(host: Column) -> Column:
    """``example.co.uk`` for ``www.example.co.uk``; a name without a dot is its own domain."""
    return F.coalesce(F.regexp_substr(host, F.lit(rf"[^.]+\.{_SUFFIX}$")), host)
