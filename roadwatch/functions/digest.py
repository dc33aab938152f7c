"""Salted plate digests (pseudonyms, not anonymisation).

The digest is the upper-case hexadecimal MD5 of the UTF-8 bytes of the plate
followed by a salt.  Plates come from a small alphabet, so a digest can be
reversed by enumeration; it hides plates from casual readers only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plate_digest(plate, salt: str) -> Column:
    """Digest of ``plate`` + ``salt``; a null plate stays null."""
    if salt is None:
        raise ValueError("salt is required (it may be empty)")
    return F.upper(F.md5(F.concat(_col(plate), F.lit(salt))))


def plate_digest_legacy(plate, salt: str) -> Column:
    """Digest in the legacy form: a null plate is hashed as the text ``null``."""
    if salt is None:
        raise ValueError("salt is required (it may be empty)")
    return F.upper(F.md5(F.concat(F.coalesce(_col(plate), F.lit("null")), F.lit(salt))))


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_plate_hash(spark: SparkSession, salt: str, name: str = "plate_hash") -> str:
    """Register ``name(plate)`` as a session SQL function returning the digest.

    It is a SQL-bodied function, so it runs inside generated code with no
    Python round trip.
    """
    if salt is None:
        raise ValueError("salt is required (it may be empty)")
    if not _NAME.match(name):
        raise ValueError(f"not a plain function name: {name!r}")
    quoted = salt.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(plate STRING) RETURNS STRING "
        f"RETURN upper(md5(concat(plate, '{quoted}')))"
    )
    return name
