"""A common storage format for checked rows of any schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from plumbline.functions.verdicts import BASIS, RESULT

# Spark's default formats would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def serialize_checked_rows(
    checked_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize rows to the ``keep`` columns, then ``sample_json``, ``check_result`` and ``basis``.

    The result and basis must be the last two input columns. The JSON object contains all other
    columns in order, regardless of their names, and omits null fields.
    """
    names = checked_df.columns[:-2]
    positional_names = [f"c{index}" for index in range(len(names))]
    fields = [
        col(positional_name).alias(name)
        for positional_name, name in zip(positional_names, names)
    ]
    return checked_df.toDF(*positional_names, "check_result", BASIS).select(
        *[fields[names.index(name)] for name in keep],
        to_json(struct(*fields), _JSON_OPTIONS).alias("sample_json"),
        "check_result",
        BASIS,
    )


def deserialize_checked_rows(detail_df: DataFrame, schema: str) -> DataFrame:
    """Parse stored rows back into checked rows, using the DDL ``schema`` of their JSON fields."""
    parsed_df = detail_df.withColumn("_fields", from_json("sample_json", schema))
    return parsed_df.select("_fields.*", col("check_result").alias(RESULT), BASIS)
