"""The seeded string generator.

Each generator row id maps to the first 10 characters of the lower-case hexadecimal MD5
digest of ``"<seed>:<id>"`` (both in decimal). The mapping is a pure function of seed and
id, so a generated table or stream is repeatable and any row can be recomputed on any
executor without coordination.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENERATED_LENGTH = 10


def generated_string(row_id: Column | str, seed: int = 42) -> Column:
    """The 10-character hexadecimal string of a generator row id."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    key = F.concat(F.lit(f"{int(seed)}:"), row_id.cast("string"))
    return F.substring(F.md5(key), 1, GENERATED_LENGTH)
