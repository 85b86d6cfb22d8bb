"""Text formats for job output. Writers fail if the path already exists, so data is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelmill.functions.fields import quote_csv_field


def write_keyed(
    df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str]
) -> None:
    """Write numeric columns as ``key TAB value`` lines. Multiple columns or array elements are comma-separated."""

    def concat_columns(columns: Sequence[str]) -> Column:
        array_columns = {
            c for c in columns if isinstance(df.schema[c].dataType, ArrayType)
        }
        return F.concat_ws(
            ",",
            *(
                F.col(c).cast("array<string>" if c in array_columns else "string")
                for c in columns
            )
        )

    df.select(
        F.concat_ws("\t", concat_columns(keys), concat_columns(values))
    ).write.text(path)


def read_keyed(
    spark: SparkSession, path: str, key_schema: str, value_schema: str
) -> DataFrame:
    """Read the output of :func:`write_keyed`. Each schema has either scalar columns or a single array column."""

    def cast_fields(source_column: str, schema: str) -> list[Column]:
        return [
            (
                F.col(source_column)
                if isinstance(column.dataType, ArrayType)
                else F.get(source_column, position)
            )
            .cast(column.dataType)
            .alias(column.name)
            for position, column in enumerate(StructType.fromDDL(schema))
        ]

    split_lines = spark.read.text(path).select(
        F.split(F.substring_index("value", "\t", 1), ",").alias("keys"),
        F.split(F.substring_index("value", "\t", -1), ",").alias("values"),
    )
    return split_lines.select(
        *cast_fields("keys", key_schema), *cast_fields("values", value_schema)
    )


def write_predictions(
    df: DataFrame, path: str, id_column: str, prediction_column: str
) -> DataFrame:
    """Write headerless ``id,prediction`` lines and return the rows read back from ``path``."""
    predictions = df.select(F.col(id_column).alias("id"), prediction_column)
    prediction_text = F.coalesce(F.col(prediction_column).cast("string"), F.lit(""))
    predictions.select(
        F.concat(quote_csv_field(F.col("id")), F.lit(","), prediction_text)
    ).write.text(path)
    written = df.sparkSession.read.csv(
        path, predictions.schema, escape='"', multiLine=True, lineSep="\n"
    )
    return written.fillna({"id": ""})
