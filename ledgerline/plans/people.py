"""People behind client records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import linked_groups, star_links


def duplicate_people(staged_clients: DataFrame) -> DataFrame:
    """(client_id, person_id, clients): people recorded under several client ids.

    Two ids belong to one person if any of their records share an email, or first name, last
    name and date of birth, whatever the case of the names; and so on from id to id. A missing
    or blank value, or an email without an @, links nothing. person_id is the person's smallest
    client id, and clients the number of ids. Ids of nobody else are left out."""
    email = F.when(F.col("email").contains("@"), F.struct(F.col("email").alias("email"), F.lit(None).cast("string").alias("last_name"), F.lit(None).cast("date").alias("born")))
    named = (F.col("first_name") != "") & (F.col("last_name") != "") & F.col("date_of_birth").isNotNull()
    name = F.when(named, F.struct(F.lower("first_name").alias("email"), F.lower("last_name").alias("last_name"), F.col("date_of_birth").alias("born")))
    keys = staged_clients.select(F.col("client_id").alias("id"), F.explode(F.array(email, name)).alias("key")).filter("key IS NOT NULL")
    people = linked_groups(star_links(keys.withColumn("key", F.to_json("key"))))
    sizes = people.groupBy(F.col("group").alias("_group")).agg(F.count("*").alias("clients"))
    return people.join(sizes, F.col("group") == F.col("_group")).select(F.col("id").alias("client_id"), F.col("group").alias("person_id"), "clients")
