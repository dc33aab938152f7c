"""JSON text of a pass, for trails and message replay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import PASS_FIELDS


def encode_pass(prefix: str | None = None) -> Column:
    """JSON object of the nine pass fields; null fields are left out.

    ``to_json`` keeps non-ASCII text as is, writes longs as JSON integers
    and doubles as JSON numbers.
    """
    cols = [F.col(f"{prefix}.{f}" if prefix else f).alias(f) for f in PASS_FIELDS]
    return F.to_json(F.struct(*cols))
