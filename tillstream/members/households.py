"""Group members into households by shared delivery contact numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.operators.graph import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.storage import materialize


def assign_households(invoices: DataFrame) -> DataFrame:
    """Return each member's household ID (the household's lowest card number) and household size.

    A household is a connected component of members linked by shared contact numbers. Each member is
    linked only to the lowest card for a contact number, which avoids generating all pairs.
    """
    contact = F.nullif(F.col("DeliveryAddress.ContactNumber"), F.lit("")).alias(
        "contact"
    )
    card_contacts = materialize(
        filter_member_rows(invoices).select(CARD, contact).distinct()
    )
    with_contact = card_contacts.filter(F.col("contact").isNotNull())
    contact_stats = with_contact.groupBy("contact").agg(
        F.min(CARD).alias("a"), F.count("*").alias("cards")
    )
    shared_contacts = materialize(
        contact_stats.filter(F.col("cards") > 1).drop("cards")
    )
    edges = lookup_join(with_contact, shared_contacts, ["contact"], "inner").select(
        "a", F.col(CARD).alias("b")
    )

    components = connected_components(edges).withColumnRenamed("node", CARD)
    households = components.groupBy("component").agg(
        F.min(CARD).alias("least"), F.count("*").alias("size")
    )
    return (
        card_contacts.select(CARD)
        .distinct()
        .join(lookup_join(components, households, ["component"], "inner"), CARD, "left")
        .select(
            CARD,
            F.coalesce("least", CARD).alias("household_id"),
            F.coalesce("size", F.lit(1)).alias("household_size"),
        )
    )
