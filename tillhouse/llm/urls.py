"""URL parsing helpers for extracting the host, path, registered domain and public suffix."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import fold_ascii

# Common two-label public suffixes. Any top-level domain is also treated as a public suffix.
PUBLIC_SUFFIXES = frozenset("""
    ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.tr com.tw edu.au github.io gov.au gov.uk ne.jp net.au or.jp org.au org.uk
    """.split())

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USER_OR_PORT_PATTERN = r"^[^@]*@|\.?(:\d*)?\z"
_IP_ADDRESS_PATTERN = r"^(\[|[\d.]+\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority after the first ``://``, or an empty string."""
    return fold_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that equivalent hosts compare equal."""
    return F.regexp_replace(F.coalesce(host, F.lit("")), _USER_OR_PORT_PATTERN, "")


def with_domain(
    sites: DataFrame, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add the longest matching public ``suffix`` and the registered ``domain`` of each ``site``.

    The domain is the suffix plus one label. For an IP address or a single-label host, the domain
    is the site itself and the suffix is empty.
    """
    suffix_labels = F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_public_suffix = F.substring_index("site", ".", -num_labels).isin(
            sorted(public_suffixes)
        )
        suffix_labels = F.when(is_public_suffix, num_labels).otherwise(suffix_labels)
    has_no_suffix = F.col("site").rlike(_IP_ADDRESS_PATTERN) | ~F.col("site").contains(
        "."
    )

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", F.col("site"), F.lit("."), -count)

    return sites.withColumns(
        {
            "domain": F.when(has_no_suffix, F.col("site")).otherwise(
                take_last_labels(suffix_labels + 1)
            ),
            "suffix": F.when(has_no_suffix, "").otherwise(
                take_last_labels(suffix_labels)
            ),
        }
    )
