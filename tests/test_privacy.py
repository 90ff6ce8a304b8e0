"""De-identified encounters: the keyed pseudonym, linked visits, and unknown patients."""

import hashlib
import hmac

import pytest

from supplyline.operators.privacy import deidentified_encounters, hmac_sha256

ENCOUNTER = ("Id string, START string, PATIENT string, ENCOUNTERCLASS string, CODE bigint, TOTAL_CLAIM_COST double, "
             "PAYER_COVERAGE double")


@pytest.mark.parametrize("secret", [b"short", b"x" * 64, b"longer than one block " * 5])
def test_hmac_matches_standard_library(spark, secret):
    texts = ["", "a", "Grüße", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hmac_sha256("t", secret).alias("h"))
    assert {r["t"]: r["h"] for r in df.collect()} == {
        t: None if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_encounters_are_linked_and_counted_once(spark):
    # Patients and visits made up for the test.
    visits = spark.createDataFrame([
        ("e1", "2020-03-01T23:59:59Z", "p1", "wellness", 1, 10.0, 0.0),
        ("e1", "2020-03-01T23:59:59Z", "p1", "wellness", 1, 10.0, 0.0),
        ("e2", "2020-02-28T00:00:00Z", "p1", "urgent", 2, 20.0, 5.0),
        ("e3", "2021-01-01T10:00:00Z", "unknown", "urgent", 3, 30.0, 5.0),
    ], ENCOUNTER)
    people = spark.createDataFrame([("p1", "1979-12-31", "F", "Westvale")] * 2,
                                   "Id string, BIRTHDATE string, GENDER string, STATE string")
    rows = {r["code"]: r for r in deidentified_encounters(visits, people, b"made up").collect()}
    assert {c: (r["birth_decade"], r["gender"], r["state"], r["day_no"]) for c, r in rows.items()} == {
        1: (1970, "F", "Westvale", 2), 2: (1970, "F", "Westvale", 0), 3: (None, None, None, 0)}
    assert rows[1]["patient_key"] == rows[2]["patient_key"] != rows[3]["patient_key"]


def test_secret_is_required():
    with pytest.raises(ValueError):
        hmac_sha256("t", b"")
