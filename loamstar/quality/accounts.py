"""Entity resolution for user accounts, since names are not unique identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loamstar.functions.text import MISSING_TEXT
from loamstar.operators.graphs import connected_components
from loamstar.operators.joins import lookup


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Link users by shared email or FCM token, and return each user's group id (lowest user id) and group size."""
    contacts = users.selectExpr(
        "id", "posexplode(array(lower(trim(email)), fcm_token)) AS (kind, contact)"
    ).filter(f"trim(contact) != '' AND contact != '{MISSING_TEXT}'")
    # An edge from each user to the lowest id sharing the contact connects them all without pairwise edges.
    join_keys = ["kind", "contact"]
    shared_contacts = (
        contacts.groupBy(join_keys)
        .agg(F.min("id").alias("first"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        lookup(contacts, shared_contacts, join_keys, "inner").select("id", "first")
    )

    groups = lookup(users.selectExpr("id AS node"), components, "node").selectExpr(
        "node AS user_id", "nvl(component, node) AS group_id"
    )
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return lookup(groups, group_sizes, "group_id").fillna(1, ["group_size"])
