"""Feature handling: drop the row id, separate the label, build vectors, validate."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def drop_id(df: DataFrame, id_col: str) -> DataFrame:
    """Every row and every column but the id, in table order."""
    if id_col not in df.columns:
        raise ValueError(f"id column {id_col!r} does not exist; columns are {df.columns}")
    return df.drop(id_col)


def feature_names(df: DataFrame, label_col: str, id_col: str | None = None) -> list[str]:
    return [c for c in df.columns if c != label_col and c != id_col]


def check_features_numeric(df: DataFrame, features: list[str]) -> None:
    types = dict(df.dtypes)
    for c in features:
        if c not in types:
            raise ValueError(f"feature column {c!r} is missing")
        if not is_numeric(df.schema[c].dataType):
            raise ValueError(f"feature column {c!r} is not numeric (type {types[c]})")


def select_label(df: DataFrame, label_col: str, id_col: str | None = None, label_alias: str = "label") -> DataFrame:
    """The label first (renamed to ``label_alias``), then every feature in table order."""
    if label_col not in df.columns:
        raise ValueError(f"label column {label_col!r} is missing; columns are {df.columns}")
    if id_col is not None and id_col not in df.columns:
        raise ValueError(f"id column {id_col!r} does not exist")
    features = feature_names(df, label_col, id_col)
    check_features_numeric(df, features)
    return df.select(F.col(label_col).alias(label_alias), *features)


def non_null(col: str) -> F.Column:
    """The column, or a job failure naming it when a value is null."""
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"feature {col!r} has a null value"))).otherwise(
        F.col(col)
    )


def assemble(df: DataFrame, features: list[str], output_col: str = "features") -> DataFrame:
    """Add an MLlib vector of the features in the given order; nulls fail the job."""
    check_features_numeric(df, features)
    return VectorAssembler(inputCols=features, outputCol=output_col, handleInvalid="error").transform(df)


def feature_long_form(df: DataFrame, features: list[str], id_col: str) -> DataFrame:
    """One row per input row and vector position: id, position, feature, value.

    The vector is the features in the given order as doubles; a null or
    non-numeric feature fails.
    """
    check_features_numeric(df, features)
    names = F.array(*[F.lit(f) for f in features])
    values = F.array(*[non_null(f).cast("double") for f in features])
    return df.select(F.col(id_col), F.posexplode(values).alias("position", "value")).select(
        id_col,
        F.col("position").cast("bigint").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("feature"),
        "value",
    )


def column_report(df: DataFrame, table: str, label_col: str, id_col: str | None) -> DataFrame:
    """Role, type, null count and usability of every column of one table.

    One aggregation pass counts the nulls of every column and the distinct
    labels; a missing label gets its own row with null type and nulls.
    """
    spark = df.sparkSession
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    has_label = label_col in df.columns
    if has_label:
        aggs.append(F.count_distinct(F.col(label_col)).alias("label_classes"))
    stats = df.agg(*aggs).collect()[0]
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = field.name
        nulls = int(stats[f"n{i}"])
        if c == id_col:
            role, ok = "id", True
        elif c == label_col:
            role = "label"
            ok = nulls == 0 and int(stats["label_classes"]) == 2
        else:
            role = "feature"
            ok = is_numeric(field.dataType) and nulls == 0
        rows.append((table, c, role, field.dataType.simpleString(), nulls, ok))
    if not has_label:
        rows.append((table, label_col, "label", None, None, False))
    schema = "table string, column string, role string, type string, nulls bigint, ok boolean"
    return spark.createDataFrame(rows, schema)
