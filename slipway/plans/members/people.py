"""Entity resolution for people across order forms, mooring forms and bookings.

Two mentions match if they have the same name and share a contact: an email address, phone number or
street address. Matches are transitive, so an identity persists when contact details change, and a
child's first membership of their own is linked to them through their family's address.
Three rules prevent false matches:

- a contact the catalog marks as shared, such as the front desk's, requires a second matching attribute;
- a name at edit distance 1 from a more frequent name with the same contact is treated as a typo, but
  is linked only to the most frequent candidate, so that it cannot merge two siblings;
- two names on the same form are never treated as typos of each other for that form's contacts.

No rule depends on how many people use a contact, so other people's records never split an existing identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)

from slipway.functions.arrays import length
from slipway.operators.components import connected_components
from slipway.operators.similarity import find_similar_pairs
from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric


def resolve_people(mentions: DataFrame) -> DataFrame:
    """Assign a `person_id` and canonical `person_name` to each row from `extract_person_mentions`.

    `person_id` is the `mention_id` of the person's earliest mention.
    """
    # Mentions with the same spelling and contacts share a profile, which is a single node in the graph.
    profiled_mentions = mentions.withColumn("profile", xxhash64("spelling", "contacts"))
    # Contacts are only compared for equality from here on, so they can be hashed like profiles.
    hashed_mentions = profiled_mentions.withColumn(
        "contacts", transform("contacts", lambda contact: xxhash64(contact))
    )
    mentions, mention_count = materialize_with_metric(hashed_mentions)
    components = connected_components(_link_profiles(mentions)).withColumnRenamed(
        "node", "profile"
    )
    output_columns = ("mention_id", "source", "record_id", "role", "seen_at", "name")
    unresolved = mentions.select(
        *output_columns, "profile", (length(col("contacts")) == 0).alias("alone")
    )
    # Treat each mention with no contacts as a separate person.
    person_key = struct(
        when(~col("alone"), coalesce("component", "profile")).alias("component"),
        when(col("alone"), col("mention_id")).alias("alone"),
    )
    resolved = materialize(
        salted_join(
            unresolved, components, ["profile"], row_count=mention_count
        ).select(*output_columns, person_key.alias("person"))
    )
    people = (
        resolved.groupBy("person", "name")
        .agg(
            count("*").alias("uses"),
            F.min(struct("seen_at", "mention_id")).alias("first"),
        )
        .groupBy("person")
        .agg(
            F.min("first")["mention_id"].alias("person_id"),
            min_by("name", struct(-col("uses"), "first")).alias("person_name"),
        )
    )
    return salted_join(resolved, people, ["person"], row_count=mention_count).drop(
        "person"
    )


def _link_profiles(mentions: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between profiles of the same person. The result may contain duplicates."""
    profile_contacts, profile_contact_count = materialize_with_metric(
        mentions.groupBy("profile", "spelling", "contacts")
        .count()
        .select("profile", "spelling", "count", explode("contacts").alias("contact"))
    )
    name_counts = materialize(
        profile_contacts.groupBy("contact", "spelling").agg(
            F.sum("count").alias("uses"),
            F.min("profile").alias("b"),
            (count("*") > 1).alias("is_shared"),
        )
    )
    join_inputs = (
        df.withColumn("spelling", xxhash64("spelling"))
        for df in (profile_contacts, name_counts.filter("is_shared"))
    )
    exact_matches = salted_join(
        *join_inputs, ["contact", "spelling"], "inner", row_count=profile_contact_count
    )
    return exact_matches.select(col("profile").alias("a"), "b").union(
        _find_typo_pairs(name_counts, mentions)
    )


def _find_typo_pairs(name_counts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pair the profile of each misspelt name with the profile of its most likely correction."""
    observed_names = name_counts.select("contact", "spelling", "uses", "b")
    candidate_names = observed_names.toDF(
        "contact", "lookalike", "lookalike_uses", "lookalike_b"
    )
    similar_pairs = find_similar_pairs(
        observed_names,
        candidate_names,
        ["contact"],
        "spelling",
        "lookalike",
        max_edits=1,
    ).withColumns(
        {
            "typed": _name_frequency_key("uses", "spelling", "b"),
            "meant": _name_frequency_key("lookalike_uses", "lookalike", "lookalike_b"),
        }
    )
    known_non_matches = (
        mentions.select(
            "contacts", "spelling", explode("lookalikes").alias("lookalike")
        )
        .select(explode("contacts").alias("contact"), "spelling", "lookalike")
        .distinct()
    )
    return (
        similar_pairs.filter(col("meant") > col("typed"))
        .join(known_non_matches, known_non_matches.columns, "left_anti")
        .groupBy("contact", "typed")
        .agg(F.max("meant").alias("meant"))
        .select("typed.b", "meant.b")
    )


def _name_frequency_key(
    count_column: str, spelling_column: str, profile_column: str
) -> Column:
    """Build a sort key that orders names by ascending frequency and includes the profile as `b`."""
    return struct(
        col(count_column).alias("uses"),
        col(spelling_column).alias("spelling"),
        col(profile_column).alias("b"),
    )
