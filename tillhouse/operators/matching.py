"""Matching customer records without a usable email, by noted phone lines and similar names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import source_key
from tillhouse.operators.components import connected_components

# Accented Latin letters and their plain ones.
_ACCENTED = {chr(c): plain for c in range(0xDF, 0x250)
             if len(plain := unicodedata.normalize("NFD", chr(c))[0]) == 1 and "a" <= plain <= "z" and plain != chr(c)}
LINE_DIGITS = 9


def plain_name(name: Column) -> Column:
    """A name as its letters alone: lower case, without accents, spaces and marks."""
    folded = F.translate(F.lower(name), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.regexp_replace(folded, r"[^\p{L}]+", "")


def phone_line(phone: Column) -> Column:
    """The last nine digits of a phone number, which identify its line; NULL for notes that hold no number."""
    line = F.right(F.regexp_replace(phone, "[^0-9]", ""), F.lit(LINE_DIGITS))
    return F.when((F.length(line) == LINE_DIGITS) & ~line.rlike("^0+$"), line)


def near_names(name: Column) -> Column:
    """The name and every text left by dropping one of its letters.

    Two names share one of these if one letter is missing, doubled, wrong or swapped with its
    neighbour, or if each lacks one letter of the other.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(F.length(name) > 0, F.array_distinct(F.concat(F.array(name), shorter)))


def noted_phones(patron_phones: DataFrame, profile_phones: DataFrame, versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """Both platforms' phone notes as customer_key, name and line; notes without a number are left out."""
    pat = patron_phones.select(source_key(versioned, "patron", "patron_key").alias("customer_key"), F.col("heard_name").alias("name"), "phone")
    pro = profile_phones.select(source_key(snapshot, "profile", "profile_no", scope="site_no").alias("customer_key"), F.col("heard_name").alias("name"), "phone")
    return pat.unionByName(pro).select("customer_key", "name", phone_line(F.col("phone")).alias("line")).where(F.col("line").isNotNull())


def match_by_phone_and_name(dim_customer: DataFrame, phones: DataFrame) -> DataFrame:
    """The person behind each customer record, found by email, or else by phone line and similar name.

    Records on one phone line are linked if their names, as registered or as noted, are alike
    (``near_names``). Members of a household share a line under other names and stay apart. Links
    run between people, so records that share an email move together, and are followed until no
    group grows. Every line and near name links to its smallest person only, so no pairs are built.

    Returns customer_key, person_key (by email), matched_person_key (the group's person with an
    email, the smallest if there are several or none), match_method (email, phone and name, or
    unmatched) and group_records, the number of records in the group.
    """
    people = dim_customer.select("customer_key", "person_key", F.concat_ws("", "first_name", "last_name").alias("own_name"))
    noted = phones.join(people, "customer_key").select(
        "person_key", "line", F.explode(F.array_distinct(F.transform(F.array("own_name", F.coalesce("name", F.lit(""))), plain_name))).alias("name"))
    keyed = noted.select("person_key", F.explode(F.transform(near_names(F.col("name")), lambda n: F.xxhash64("line", n))).alias("near"))
    least = keyed.groupBy("near").agg(F.min("person_key").alias("least"), F.max("person_key").alias("most")).where("least <> most")
    links = keyed.join(least, "near").select(F.col("person_key").alias("a"), F.col("least").alias("b")).distinct()
    groups = connected_components(links).withColumnRenamed("node", "person_key")
    found = dim_customer.select("customer_key", "person_key", "email").join(groups, "person_key", "left").withColumn("root", F.coalesce("root", "person_key"))
    chosen = found.groupBy("root").agg(F.min(F.struct(F.col("email").isNull().alias("no_email"), "person_key")).alias("best"), F.count(F.lit(1)).alias("group_records"),
                                       F.count_distinct("person_key").alias("_people"))
    method = F.when(F.col("email").isNotNull(), "email").when(F.col("_people") > 1, "phone and name").otherwise("unmatched")
    return found.join(chosen, "root").select("customer_key", "person_key", F.col("best.person_key").alias("matched_person_key"),
                                             method.alias("match_method"), "group_records")
