"""Tests for numbers that exceed the digit limits of Spark's JSON parsers. All response bodies are synthetic."""

from datetime import datetime
from decimal import Decimal

from realyield import schemas
from realyield.sources.records import (
    parse_records,
    get_quarantine_records,
    get_valid_records,
)
from realyield.sources.responses import DEPOSITS, route
from tests.support import assert_same_rows, rows

HUGE_NUMBER = "9" * 1001


def make_responses(spark, *bodies):
    payloads = [
        (payload_id, 1, DEPOSITS, None, datetime(2025, 1, 2), 200, body)
        for payload_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(payloads, schemas.INPUT_SCHEMAS["payloads"])


def test_long_numbers_do_not_affect_json_validation(spark):
    valid = [
        f"[{HUGE_NUMBER}]",
        f'[ -{HUGE_NUMBER}.5e3 , "\\\\", {HUGE_NUMBER}]',
        "[" + 'true, "a\\"b", 1.5, ' * 50_000 + f"{HUGE_NUMBER}]",
    ]
    malformed = [
        HUGE_NUMBER,
        f"{HUGE_NUMBER}]",
        f"[0{HUGE_NUMBER}]",
        f"[+{HUGE_NUMBER}]",
        f"[{HUGE_NUMBER}.]",
        f"[{HUGE_NUMBER}",
        f"[{{{HUGE_NUMBER}: 1}}]",
    ]
    expected = [
        ("ok", 1),
        ("ok", 3),
        ("ok", 150_001),
        *[("malformed", None)] * len(malformed),
    ]
    actual = rows(
        route(make_responses(spark, *valid, *malformed)),
        "payload_id",
        "outcome",
        "n_records",
    )
    assert_same_rows(
        actual, [(payload_id, *result) for payload_id, result in enumerate(expected)]
    )


def test_long_numbers_round_from_full_precision_and_only_invalid_records_are_quarantined(
    spark,
):
    below_midpoint = "0.30004" + "9" * 40
    name = "é " + "7" * 50 + ","
    valid = [
        f'{{"entidad":"{name}","tnaClientes":{below_midpoint}}}',
        f'{{"entidad":"quoted","tnaClientes":"{below_midpoint}"}}',
        f'{{"entidad":"longer","tnaClientes":{below_midpoint}{HUGE_NUMBER},"ignored":{HUGE_NUMBER}}}',
    ]
    invalid = {
        f'{{"tnaClientes":{HUGE_NUMBER}}}': "tnaClientes",
        f'{{"entidad":{below_midpoint}}}': "entidad",
        HUGE_NUMBER: "record",
    }
    records = parse_records(
        make_responses(spark, f"[{','.join([*valid, *invalid])}]"), [DEPOSITS]
    )

    rates = get_valid_records(records, DEPOSITS).select(
        "bank", records["client_rate"].cast(schemas.DEPOSIT_RATE)
    )
    assert sorted(rows(rates)) == [
        (bank, Decimal("0.3000")) for bank in sorted([name, "quoted", "longer"])
    ]
    assert dict(rows(get_quarantine_records(records), "content", "reason")) == invalid
