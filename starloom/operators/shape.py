"""Reshaping: flattening nested structs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its leaf fields, recursively, named by
    the path joined with ``sep`` (``address.geolocation.lat`` becomes
    ``address_geolocation_lat``). Arrays and maps stay as they are. A null
    struct makes all leaves below it null. A flattened name that clashes with
    another column raises ``ValueError``. One projection, no shuffle."""
    out: list = []
    names: list[str] = []

    def walk(path: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(path + [f.name], f.dataType)
        else:
            ref = ".".join(f"`{p}`" for p in path)
            names.append(sep.join(path))
            out.append(F.col(ref).alias(sep.join(path)))

    for f in df.schema.fields:
        walk([f.name], f.dataType)
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"flattened column name {n!r} clashes with another column")
        seen.add(n)
    return df.select(*out)
