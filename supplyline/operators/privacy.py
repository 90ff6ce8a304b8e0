"""De-identified patient encounters: keyed pseudonyms instead of names and ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64  # SHA-256 works on blocks of this size


def hmac_sha256(text: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column as lowercase hex; NULL stays NULL.

    The padded secret is part of the query plan, so keep plans and event logs
    as private as the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def deidentified_encounters(encounters: DataFrame, patients: DataFrame, secret: bytes) -> DataFrame:
    """One row per encounter with a pseudonym for its patient and no identifying column.

    Dates become days since the patient's first encounter and birth dates
    decades. An encounter of an unknown patient keeps its pseudonym; the
    patient's decade, gender and state are NULL.
    """
    day = F.to_date(F.substring("START", 1, 10))
    first_days = encounters.groupBy("PATIENT").agg(F.min(day).alias("first_day"))
    people = patients.groupBy(F.col("Id").alias("PATIENT")).agg(
        F.min(F.struct("BIRTHDATE", "GENDER", "STATE")).alias("person"))
    known = first_days.join(people, "PATIENT", "left")
    visits = encounters.select("Id", "PATIENT", day.alias("day"), "ENCOUNTERCLASS", "CODE", "TOTAL_CLAIM_COST",
                               "PAYER_COVERAGE").dropDuplicates(["Id"])
    birth_year = F.year(F.to_date(F.substring("person.BIRTHDATE", 1, 10)))
    return visits.join(known, "PATIENT", "left").select(
        hmac_sha256("PATIENT", secret).alias("patient_key"),
        (birth_year - F.pmod(birth_year, F.lit(10))).cast("int").alias("birth_decade"),
        F.col("person.GENDER").alias("gender"),
        F.col("person.STATE").alias("state"),
        F.date_diff("day", "first_day").alias("day_no"),
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("CODE").alias("code"),
        F.col("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        F.col("PAYER_COVERAGE").alias("payer_coverage"),
    )
