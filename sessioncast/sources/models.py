"""The model table: stored winners that forecast without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One row per series and stored model.
MODEL_SCHEMA = (
    "item_id string, model string, rmse double, n_obs bigint, trained_through date, "
    "params array<double>, sigma double"
)


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table as Parquet, replacing an earlier one."""
    models.select("item_id", "model", "rmse", "n_obs", "trained_through", "params", "sigma").write.mode(
        "overwrite"
    ).parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table with its declared schema."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
