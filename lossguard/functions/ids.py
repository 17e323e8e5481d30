"""Deterministic alert ids.

An alert id must be the same in the alert history and in the published
message, and a retried batch must reproduce it. It is therefore derived from
the identity of the check (run, batch, message key, person and time) rather than drawn at
random, and shaped as an RFC 9562 version-8 UUID.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(c: Column) -> Column:
    # Distinguish NULL from every string, including the empty one.
    return F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit("n"))


def uuid_from(*parts: Column) -> Column:
    """UUID-shaped id from the MD5 of the given parts."""
    h = F.md5(F.concat_ws("\u001f", *[_part(p) for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("8"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
