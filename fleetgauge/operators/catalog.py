"""The catalog of users, databases, schemas and tables."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.text import strip_padding
from fleetgauge.schemas import CLUSTER


def select_catalog_objects(
    catalog: DataFrame,
    kind: Literal["user", "database", "schema", "table"],
    id_col: str,
    name_col: str,
    *extra_cols: str
) -> DataFrame:
    """Select catalog objects of one kind, aliasing the id as `id_col` and the unpadded name as `name_col`."""
    objects = catalog.where(F.col("kind") == kind)
    return objects.select(
        CLUSTER,
        F.col("oid").alias(id_col),
        strip_padding("object_name").alias(name_col),
        *extra_cols
    )
