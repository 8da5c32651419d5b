"""Identity resolution: group customers linked directly or transitively by exact matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import is_non_empty, collapse_spaces
from forecourt.operators.components import connected_components, build_star_edges
from forecourt.operators.skew import lookup, with_group_totals
from forecourt.plans.customers import with_birth_dates
from forecourt.session import materialize

# Placeholder that clerks enter when a birth date is required but unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
PLACE = ("address", "city")
# A match attribute (``detail``) is a birth date or an address. Columns that do not apply are null.
DETAIL = ("dob", *PLACE)
# Cross joining an id's names and attributes is cheap while the product of their counts is within
# this factor of their sum.
SMALL_FACTOR = 8


def master_ids(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign one master id to all the ids under which a person has registered.

    Two ids are linked if they share a name and also a birth date or an address.
    """
    profiles = with_birth_dates(customers.dropna(subset="id")).select(
        F.col("id").alias("customer_id"),
        collapse_spaces(F.upper("name")).alias("name"),
        "dob",
    )
    names = (
        profiles.filter(is_non_empty(F.col("name")))
        .select("customer_id", "name")
        .distinct()
    )
    birth_dates = profiles.filter(F.col("dob") != PLACEHOLDER_BIRTH_DATE).select(
        "customer_id", "dob"
    )
    attributes = birth_dates.unionByName(
        _select_known_addresses(addresses), allowMissingColumns=True
    )
    edges = _build_same_name_edges(names, attributes)
    aggregates = {"master_id": F.min("customer_id"), "group_size": F.count("*")}
    return _with_component_totals(
        profiles.select("customer_id").distinct(), edges, aggregates
    )


def shared_address_groups(addresses: DataFrame) -> DataFrame:
    """Group customers who are connected through shared current or past addresses."""
    known_addresses = _select_known_addresses(addresses)
    # Assign each address to its minimum customer id so that it is counted once per group.
    address_owners = known_addresses.groupBy(*PLACE).agg(
        F.min("customer_id").alias("customer_id")
    )
    members = (
        addresses.select("customer_id", F.lit(0).alias("places"))
        .union(address_owners.select("customer_id", F.lit(1)))
        .groupBy("customer_id")
        .agg(F.sum("places").alias("places"))
    )
    aggregates = {
        "group_id": F.min("customer_id"),
        "group_size": F.count("*"),
        "group_places": F.sum("places"),
    }
    return _with_component_totals(
        members, build_star_edges(known_addresses, "customer_id", PLACE), aggregates
    )


def _build_same_name_edges(names: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build edges between ids that share a name and an attribute.

    Names and attributes unique to one id are dropped. Each id's names are then cross joined with
    its attributes, and ids with the same combination are linked. For a catch-all id with thousands
    of both, that join would explode, so it is compared pairwise with same-name ids when cheaper.
    """
    names = materialize(_filter_shared_values(names, ["name"]), "shared-names")
    attributes = lookup(
        attributes, names.select("customer_id").distinct(), ["customer_id"], "left_semi"
    )
    attributes = attributes.select(
        "customer_id", F.struct(*DETAIL).alias("detail")
    ).distinct()
    attributes = _filter_shared_values(
        materialize(attributes, "details"), ["detail"]
    ).drop("holders")
    attributes = materialize(attributes, "shared-details")
    attribute_counts = attributes.groupBy("customer_id").agg(
        F.count("*").alias("details")
    )
    customer_names = materialize(
        lookup(names, attribute_counts, ["customer_id"]), "claims"
    )

    pairs = _select_pairwise_candidates(customer_names)
    if pairs is not None:
        customer_names = customer_names.join(
            pairs.select("customer_id").distinct(), "customer_id", "left_anti"
        )
    combinations = materialize(
        lookup(attributes, customer_names, ["customer_id"]), "combinations"
    )
    edges = build_star_edges(combinations, "customer_id", ["name", "detail"])
    if pairs is None:
        return edges
    candidates = lookup(
        attributes.toDF("a", "detail"), pairs.select("a", "b").distinct(), ["a"]
    )
    matches = candidates.join(
        attributes.toDF("b", "detail"), ["b", "detail"], "left_semi"
    )
    return edges.union(matches.select("a", "b"))


def _select_pairwise_candidates(claims: DataFrame) -> DataFrame | None:
    """Return same-name pairs for each ``customer_id`` where they cost less than its cross join.

    A pair's cost is the attribute count of ``a``, the side with fewer attributes. Pairs are
    generated only for ids whose cross join is large and exceeds the cost of enumerating the pairs.
    Return None if there is no such id.
    """
    name_count = F.col("names")
    attribute_count = F.col("details")
    skewed_ids = materialize(
        claims.groupBy("customer_id", "details")
        .agg(F.count("*").alias("names"), F.sum("holders").alias("listing"))
        .filter(
            name_count * attribute_count
            > F.greatest(SMALL_FACTOR * (name_count + attribute_count), "listing")
        )
        .select("customer_id", (name_count * attribute_count).alias("product")),
        "catch-all-ids",
    )
    if skewed_ids.isEmpty():
        return None
    left = F.struct("details", "customer_id")
    right = F.col("other")
    skewed_id_names = claims.join(skewed_ids, "customer_id")
    pairs = (
        lookup(claims.select("name", left.alias("other")), skewed_id_names, ["name"])
        .filter(left != right)
        .select("customer_id", "product", F.least(left, right), F.greatest(left, right))
        .toDF("customer_id", "product", "a", "b")
        .distinct()
    )
    aggregates = {"cost": F.sum("a.details")}
    with_cost = with_group_totals(
        materialize(pairs, "namesake-pairs"), ["customer_id"], aggregates
    )
    pair_ids = [F.col(side)["customer_id"].alias(side) for side in "ab"]
    return with_cost.filter("cost < product").select("customer_id", *pair_ids)


def _filter_shared_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose key occurs more than once, counted in ``holders``. Rows must be distinct."""
    return with_group_totals(rows, columns, {"holders": F.count("*")}).filter(
        "holders > 1"
    )


def _select_known_addresses(addresses: DataFrame) -> DataFrame:
    is_known = is_non_empty(F.col("address")) & is_non_empty(F.col("city"))
    return addresses.filter(is_known).select("customer_id", *PLACE)


def _with_component_totals(
    members: DataFrame, edges: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Add connected component aggregates to each member. One without edges is its own component."""
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    joined = members.join(components, "customer_id", "left")
    labelled = joined.withColumn("component", F.coalesce("component", "customer_id"))
    with_totals = with_group_totals(
        materialize(labelled, "groups"), ["component"], aggregates
    )
    return with_totals.select("customer_id", *aggregates)
