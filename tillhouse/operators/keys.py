"""The surrogate keys of every record the extracts mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import scoped_id, source_key


def surrogate_keys(extracts: dict[str, DataFrame], versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """One row per distinct (entity, platform, source id) with its key.

    Booking ids come from versions, tickets and both payment extracts, so payments that point
    at missing bookings get keys too. Site-scoped ids read '<site>-<id>'. Ids are
    de-duplicated once, as numbers and before any key is hashed.
    """
    # Entity, platform, kind of record, site column if ids count within a site, id column, extracts.
    records = [
        ("venue", versioned, "operator", None, "operator_key", ["operators"]),
        ("venue", snapshot, "site", None, "site_no", ["sites"]),
        ("customer", versioned, "patron", None, "patron_key", ["patrons"]),
        ("customer", snapshot, "profile", "site_no", "profile_no", ["profiles"]),
        ("booking", versioned, "reservation", None, "reservation_key", ["reservation_versions", "money_movements"]),
        ("booking", snapshot, "ticket", "site_no", "ticket_no", ["tickets", "settlements"]),
        ("payment", versioned, "movement", None, "movement_key", ["money_movements"]),
        ("payment", snapshot, "settlement", "site_no", "settle_no", ["settlements"]),
    ]
    ids, described = None, F
    for n, (entity, platform, kind, site, source_id, names) in enumerate(records):
        s, i = F.col("_s"), F.col("_i")
        for name in names:
            scope = F.col(site).cast("bigint") if site else F.lit(0).cast("bigint")
            number = F.col(source_id).cast("bigint")
            whole = scope.isNotNull() & number.isNotNull()  # an id without one of its parts is no id
            rows = extracts[name].select(F.lit(n).alias("_n"), F.when(whole, scope).alias("_s"), F.when(whole, number).alias("_i"))
            ids = rows if ids is None else ids.unionByName(rows)
        described = described.when(F.col("_n") == n, F.struct(
            F.lit(entity).alias("entity"), F.lit(platform).alias("platform"),
            (scoped_id(s, i) if site else i.cast("string")).alias("source_id"),
            source_key(platform, kind, i, scope=s if site else None).alias("key")))
    # Numbers compress so well that tasks sized by bytes would hold very many ids, so their count is fixed here.
    tasks = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ids.repartition(tasks, "_n", "_s", "_i").distinct().select(described.alias("_k")).select("_k.*")
