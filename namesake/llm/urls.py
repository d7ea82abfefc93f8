"""URL canonicalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    substr,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Captures the scheme, userinfo, host, port, path and query. The trailing fragment is not captured.
_URL_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?([^/?#\s]*?)\.?(?::(\d*))?(?=[/?#\s]|$)([^?#]*)\??([^#]*)"

# Tracking query parameters, which don't affect page content.
_TRACKING_PARAM_PATTERN = r"^(?i)(utm_[a-z]+|gclid|fbclid)(=|$)"

# Percent-encodings of the unreserved characters: letters, digits, and - . _ ~
_UNRESERVED_ESCAPE_PATTERN = r"^(?i)(2[DE]|3\d|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, drop its fragment and tracking parameters, and sort the remaining parameters.

    Lowercases the scheme and host, removes default ports and dot segments, and decodes unreserved characters. ``http``
    and ``https`` remain distinct, and trailing slashes are preserved. Values without ``scheme://`` are only trimmed.
    """
    scheme, userinfo, host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 7)
    )
    is_default_port = (port == "") | concat(lower(scheme), lit(":"), port).isin(
        "http:80", "https:443"
    )
    query_params = F.filter(
        split(_normalise_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical = concat(
        lower(scheme),
        lit("://"),
        userinfo,
        lower(host),
        when(is_default_port, "").otherwise(concat(lit(":"), port)),
        _remove_dot_segments(_normalise_percent_encoding(path)),
        regexp_replace(array_join(sort_array(query_params), "&"), "^(?=.)", "?"),
    )
    return when(scheme != "", canonical).otherwise(trim(url))


def _normalise_percent_encoding(component: Column) -> Column:
    def normalise_escape(after_percent: Column, index: Column) -> Column:
        hex_code = left(after_percent, lit(2))
        rest = substr(after_percent, lit(3))
        return (
            when(index == 0, after_percent)
            .when(
                after_percent.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                after_percent.rlike(r"^\p{XDigit}{2}"),
                concat(lit("%"), upper(hex_code), rest),
            )
            .otherwise(concat(lit("%"), after_percent))
        )

    return array_join(transform(split(rtrim(component), "%"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(^|/\.\.?)$", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
