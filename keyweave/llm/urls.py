"""Column expressions for parsing and canonicalizing URLs and building keys from them.

A URL that is null or has no ``://`` has an empty host, path and query.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyweave.llm.text import ascii_lower, null_to_empty

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|gclid|fbclid|ref)(=|$)"


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return F.regexp_extract(null_to_empty(url), pattern, 1)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: everything after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def extract_path(url: Column | str) -> Column:
    """Extract the path: everything after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form, such as ``example.org/a?x=1&y=2``.

    Removes the scheme, user info, default port, leading ``www.``, trailing dots and slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    return F.concat(_canonical_host(url), _canonical_path_and_query(url))


def reversed_host_key(url: Column | str) -> Column:
    """Build a SURT-style key such as ``org,example)/a?x=1``, which sorts a domain's pages and subdomains together."""
    return F.concat(
        F.array_join(F.reverse(F.split(_canonical_host(url), r"\.")), ","),
        F.lit(")"),
        _canonical_path_and_query(url),
    )


def _canonical_host(url: Column | str) -> Column:
    return F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")


def _canonical_path_and_query(url: Column | str) -> Column:
    query_params = F.split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(
                query_params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
            )
        ),
        "&",
    )
    path = F.concat(F.lit("/"), F.btrim(extract_path(url), F.lit("/")))
    return F.rtrim(F.concat_ws("?", path, query), F.lit("?"))
