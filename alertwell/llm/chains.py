"""Following pointers to the end of their chains, in tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.session import state_root


def chain_ends(links: DataFrame) -> DataFrame:
    """(``id``, ``last``, ``distance``) for every ``id`` of ``links`` (``id``, ``next``, ``step``).

    ``last`` is where following ``next`` from ``id`` ends, ``distance`` the sum
    of the steps on the way. Each id has one next; chains may merge but have no
    cycle. Every round joins the table with itself and so doubles the part of
    each chain that is known: a chain of a million links takes twenty rounds.
    """
    state_root(links.sparkSession)
    known = links.select("id", F.col("next").alias("last"), F.col("step").cast("long").alias("distance"), F.lit(True).alias("open")).checkpoint()
    while known.where("open").count():
        ahead = known.select(F.col("id").alias("last"), F.col("last").alias("beyond"), F.col("distance").alias("more"))
        known = known.join(ahead, "last", "left").select(
            "id", F.coalesce("beyond", "last").alias("last"),
            (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"), F.col("beyond").isNotNull().alias("open"),
        ).checkpoint()
    return known.drop("open")
