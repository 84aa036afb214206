"""Format source ids for published results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownergraph.sources.schemas import SOURCE_ID


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast all source id columns to strings, since many clients read decimals as floats."""
    id_columns = [field.name for field in df.schema if field.dataType == SOURCE_ID]
    return df.withColumns({name: F.col(name).cast("string") for name in id_columns})
