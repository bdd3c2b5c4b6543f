"""Tests for how loaders read the records already parsed by a refresh."""

import json
from datetime import datetime

from realyield import schemas
from realyield.jobs.loaders import parsed_once
from tests.support import decoded_rows, rows


def test_load_decodes_only_records_for_its_feed(spark):
    # The responses are synthetic.
    bodies = {
        "inflation": [{"fecha": "2024-12-31", "valor": 2}],
        "deposits": [{"entidad": "Uno"}] * 50,
    }
    payloads = [
        (payload_id, 1, feed, None, datetime(2025, 1, 6), 200, json.dumps(bodies[feed]))
        for payload_id, feed in enumerate([*bodies] * 200)
    ]
    with parsed_once(
        spark.createDataFrame(payloads, schemas.INPUT_SCHEMAS["payloads"]), list(bodies)
    ) as records:
        inflation_df = records.where("feed = 'inflation'")
        assert decoded_rows(inflation_df) == 200
        assert rows(inflation_df, "monthly_pct") == [("2",)] * 200
        assert rows(records.where("feed = 'deposits'"), "bank") == [("Uno",)] * 10_000
