"""Column expressions for parsing page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_host_and_folder(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and top-level path folder. Each is null if absent."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    folder = F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^/?#]+)/", 1)
    return F.nullif(F.lower(host), F.lit("")), F.nullif(folder, F.lit(""))
