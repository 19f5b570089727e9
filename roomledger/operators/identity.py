"""Entity resolution for people recorded under multiple student ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, nullif, trim

from roomledger.operators.components import connected_components
from roomledger.operators.relational import skew_join, union
from roomledger.runtime.scratch import ScratchSpace, materialize

_PERSON_KEY = ["name", "birthday"]


def _links(people: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build an edge from each id to the minimum id with the same name and birthday, avoiding all-pairs edges."""
    normalized_name = nullif(lower(trim("student_name")), lit(""))
    records = scratch.materialize(
        people.select("student_id", normalized_name.alias("name"), "birthday")
    ).dropna()
    id_ranges = records.groupBy(*_PERSON_KEY).agg(
        F.min("student_id").alias("low"), F.max("student_id").alias("top")
    )
    duplicate_keys = scratch.materialize(id_ranges.where("low < top").drop("top"))
    matches = skew_join(records, duplicate_keys, _PERSON_KEY, "inner", ["student_id"])
    return (
        matches.selectExpr("student_id AS high", "low").where("high > low").distinct()
    )


def same_person_groups(people: DataFrame) -> DataFrame:
    """Group ids transitively linked by birthday and name, ignoring case and leading or trailing spaces.

    ``people`` has ``student_id``, ``student_name`` and a typed ``birthday``, with any number of
    rows per id. Returns each id in a group of two or more, with the group's minimum id and size.
    """
    with ScratchSpace(people.sparkSession) as scratch:
        members = connected_components(
            scratch.materialize(_links(people, scratch)), scratch
        )
        roots = members.groupBy("low").agg((count("*") + 1).alias("group_size"))
        all_members = union(
            [skew_join(members, roots, ["low"], "inner", ["high"]), roots]
        )
        return materialize(
            all_members.selectExpr(
                "coalesce(high, low) AS student_id", "low AS group_id", "group_size"
            )
        )
