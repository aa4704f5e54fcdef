"""Object-store uri parsing: 'gs://bucket/object' into bucket and object name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GS_PREFIX = "gs://"


def gs_parts(uri: Column | str) -> tuple[Column, Column, Column]:
    """(is_valid, bucket, object_name) for a uri of the form gs://bucket/object.

    Valid uris start with 'gs://' in that exact case and hold a '/' with a non-empty bucket before
    the first '/' and a non-empty object name after it. The object name is kept whole, with
    further '/', spaces, '#', '?' and non-ASCII letters. Bucket and object are null when invalid.
    """
    u = F.col(uri) if isinstance(uri, str) else uri
    rest = F.substring(u, len(GS_PREFIX) + 1, 1 << 30)
    slash = F.instr(rest, "/")
    bucket = F.substring(rest, 1, slash - 1)
    obj = F.substring(rest, slash + 1, 1 << 30)
    valid = u.startswith(GS_PREFIX) & (slash > 1) & (F.length(obj) > 0)
    valid = F.coalesce(valid, F.lit(False))
    return valid, F.when(valid, bucket), F.when(valid, obj)
