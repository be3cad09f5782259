"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A word is a run of anything but the ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)  # then lower() touches A-Z alone and is quicker
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def extended(schema: StructType, ddl: str) -> StructType:
    """A schema with further fields at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])
