"""Places registered under several location ids, found by their addresses.

Two addresses name the same place if their digits are the same, in the same order, and at most
two characters differ. Only addresses with equal digits are compared. Few addresses share a
house number and a postal code, so most groups are compared directly. A large group, such as
all addresses without a number, is never paired: each address is filed under the forms it takes
when up to two characters are blanked or left out. Two addresses at most two edits apart share a
form, and the number of edits behind a shared form tells whether they are, so each form links
its addresses to one of them. That costs rows in the square of an address's length, but
grows only linearly with the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.columns import LOC, NAME
from sightline.functions.text import normalized_item_name
from sightline.operators.components import components
from sightline.plans.tables import Tables
from sightline.session import staged

MOST_EDITS = 2
# Larger groups of addresses with equal digits are linked through their forms.
PAIRED_GROUP = 64
# Stands for a blanked character; Unicode keeps this code point out of texts.
BLANK = "￿"


def edited_forms(addresses: DataFrame) -> DataFrame:
    """Every form of each address with up to two characters blanked or left out.

    ``blanked`` and ``removed`` count the edits. ``next`` is the first place that may still be edited,
    so that each choice of places comes once.
    """
    forms = addresses.select("digits", "id", F.col("address").alias("form"), *(F.lit(x).alias(n) for n, x in (("next", 1), ("blanked", 0), ("removed", 0))))
    found = forms
    for _ in range(MOST_EDITS):
        places = forms.where(F.length("form") >= F.col("next")).withColumn("at", F.explode(F.sequence("next", F.length("form"))))
        before, after = F.expr("substring(form, 1, at - 1)"), F.expr("substring(form, at + 1)")
        blank = F.struct(F.concat(before, F.lit(BLANK), after).alias("form"), (F.col("at") + 1).alias("next"), (F.col("blanked") + 1).alias("blanked"), "removed")
        remove = F.struct(F.concat(before, after).alias("form"), F.col("at").alias("next"), "blanked", (F.col("removed") + 1).alias("removed"))
        forms = places.select("digits", "id", F.inline(F.array(blank, remove)))
        found = found.union(forms)
    return found.drop("next")


def links_by_form(addresses: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all addresses at most two edits apart, without comparing them."""
    # Two characters are blanked in both addresses or in neither; those left out are left out of one.
    forms = edited_forms(addresses).groupBy("digits", "form", "blanked", "id").agg(F.min("removed").alias("removed"))
    key = ["digits", "form", "blanked"]
    centres = forms.groupBy(*key).agg(F.min(F.struct("removed", "id")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    near = F.col("blanked") + F.col("removed") + F.col("centre.removed") <= MOST_EDITS
    found = forms.join(centres, key).where(near & (F.col("id") != F.col("centre.id")))
    return found.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct()


def links_by_pair(addresses: DataFrame) -> DataFrame:
    """All pairs (a, b) of addresses with equal digits at most two edits apart, for small groups."""
    other = addresses.toDF("digits", "b", "address_b")
    pairs = addresses.toDF("digits", "a", "address_a").join(other, "digits").where("a < b")
    return pairs.where(F.levenshtein("address_a", "address_b", MOST_EDITS) >= 0).select("a", "b")


def same_places(locations: DataFrame, paired_group: int = PAIRED_GROUP) -> DataFrame:
    """Location ids that share their place with another id: the id, the place's smallest id and its number of ids.

    Rows without an id or with a blank address are left out. An id with several addresses connects them.
    """
    names = locations.where(F.col(LOC).isNotNull() & F.col(NAME).isNotNull()).select(LOC, NAME).distinct()
    names = names.select(LOC, normalized_item_name(F.col(NAME)).alias("address")).where("address <> ''").distinct()
    names = staged(names, "addresses")
    # Ids with the very same address are linked through the smallest of them, which stands for the address.
    distinct = names.groupBy("address").agg(F.min(LOC).alias("holder"))
    digits = F.regexp_replace("address", "[^0-9]", "").alias("digits")
    # An id can hold several addresses of a group, so addresses are told apart by their text's own number.
    distinct = staged(distinct.select(digits, F.monotonically_increasing_id().alias("id"), "address", "holder"), "addresses")
    sizes = distinct.groupBy("digits").agg(F.count("*").alias("size")).where("size > 1")
    grouped = distinct.join(sizes, "digits")
    columns = ("digits", "id", "address")
    near = links_by_pair(grouped.where(F.col("size") <= paired_group).select(*columns)).union(
        links_by_form(grouped.where(F.col("size") > paired_group).select(*columns))
    )
    holders = distinct.select("id", "holder")
    near = near.join(holders.toDF("a", "holder_a"), "a").join(holders.toDF("b", "holder_b"), "b").select("holder_a", "holder_b")
    same = names.join(distinct.select("address", "holder"), "address").select(LOC, "holder")
    roots = components(same.union(near).toDF("a", "b")).withColumnRenamed("root", "place_oid")
    sizes = roots.groupBy("place_oid").agg((F.count("*") + 1).alias("ids_at_place"))
    members = roots.select(F.col("node").alias(LOC), "place_oid").union(sizes.select("place_oid", "place_oid"))
    return members.join(sizes, "place_oid").select(LOC, "place_oid", "ids_at_place")


def same_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Places registered under several location ids, which split the place's counts in the ranking."""
    return same_places(Tables(spark, folder).locations)
