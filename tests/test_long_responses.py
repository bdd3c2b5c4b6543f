"""Tests that parsing cost is linear, not quadratic, in response length."""

import re

import pytest

from realyield.sources.records import FEED_FIELDS, parse_records
from realyield.sources.tables import ParquetTableProvider
from tests.support import settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.mark.parametrize("feed", FEED_FIELDS)
def test_response_body_is_not_copied_per_record(spark, datasets, capsys, feed):
    records = parse_records(
        ParquetTableProvider(spark, datasets("sf0.001"))["payloads"], [feed]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records.explain()
        plan_lines = (
            capsys.readouterr().out.partition("Generate posexplode")[0].splitlines()[1:]
        )
        records.explain("codegen")
    # Entire rows are copied between operators unless they share a whole-stage codegen stage, marked *(id) in the plan.
    codegen_stages = {re.match(r"[ +-]*(\*\(\d+\))?", line)[1] for line in plan_lines}
    assert len(codegen_stages) == 1 and None not in codegen_stages
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_LIMIT_BYTES
    )
