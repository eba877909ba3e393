"""Incremental loading of the catalogue fact table from batches of new plants and child records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from loamstar.operators.joins import attach_totals, lookup, union_all
from loamstar.operators.products import Cogroup
from loamstar.plans.facts import CATALOGUE_KEYS
from loamstar.sources.stored import StoredTable

# Maps each source table to its key column. A fact row references one member of each table.
_MEMBER_KEYS = {"plants": "listed", **CATALOGUE_KEYS}


class CatalogueFact:
    """Fact table holding the Cartesian product of each plant's child records, deduplicated across versions.

    The table is append-only. ``total_plants`` would change on every row with each batch, so it is
    computed at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.members = StoredTable(spark, f"{path}/members")
        self.combinations = StoredTable(spark, f"{path}/combinations")

    def read(self) -> DataFrame:
        """Return the fact table, with ``is_new`` flagging the rows added by the latest batch."""
        last_batch_id = self.combinations.label()
        totals = (
            self.members.read()
            .filter(col("delivery") <= last_batch_id)
            .groupBy("plant_id")
            .agg(expr("bit_count(bit_or(shiftleft(1, kind))) AS kinds"))
            .selectExpr(f"count_if(kinds = {len(_MEMBER_KEYS)}) AS total_plants")
        )
        fact = attach_totals(self.combinations.read(), totals)
        return fact.withColumn("is_new", col("delivery") == last_batch_id).drop(
            "delivery"
        )

    def apply(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        """Append a batch of rows from any of the five source tables, skipping rows already stored.

        Batch ids must increase. Replaying a batch is a no-op, but new rows under an old batch id raise
        ``ValueError``. An interrupted batch is completed by the next call.
        """
        last_batch_id = self.combinations.label()
        new_members = self._unknown_members(tables)
        if last_batch_id is not None and batch_id <= last_batch_id:
            if new_members.isEmpty():
                return
            raise ValueError(
                f"delivery {batch_id} has new rows, but {last_batch_id} is applied; give it a higher number"
            )
        self.members.append(
            new_members.withColumn("delivery", lit(batch_id).cast("long"))
        )
        is_new = lit(True) if last_batch_id is None else col("delivery") > last_batch_id
        new_combinations = _build_new_combinations(
            self.members.read().withColumn("is_new", is_new)
        )
        self.combinations.append(
            new_combinations.withColumn("delivery", lit(batch_id).cast("long")),
            batch_id,
        )

    def _unknown_members(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        members = union_all(
            df.selectExpr(
                f"{list(_MEMBER_KEYS).index(name)} AS kind",
                "id",
                "id AS plant_id" if name == "plants" else "plant_id",
            )
            for name, df in tables.items()
            if name in _MEMBER_KEYS
        )
        members = members.dropna().distinct()
        return (
            lookup(members, self.members.read(), members.columns, "anti")
            if self.members.exists()
            else members
        )


def _build_new_combinations(members: DataFrame) -> DataFrame:
    """Build the combinations that contain a new member, without computing the full product.

    Each is generated once, under ``first_new``, the first kind in which it has a new member. It uses
    only existing members for earlier kinds, and any member for later kinds.
    """
    new_kinds = (
        members.filter("is_new").selectExpr("plant_id", "kind AS first_new").distinct()
    )
    eligible_members = lookup(members, new_kinds, "plant_id", "inner").filter(
        "kind > first_new OR is_new = (kind = first_new)"
    )
    member_exprs = [
        f"if(kind = {kind}, id, NULL) AS {column}"
        for kind, column in enumerate(_MEMBER_KEYS.values())
    ]
    group_keys = ["plant_id", "first_new"]
    combinations = Cogroup.of(
        [eligible_members.selectExpr(*group_keys, *member_exprs)],
        group_keys,
        outer=False,
    ).product()
    return combinations.select("plant_id", *CATALOGUE_KEYS.values())
