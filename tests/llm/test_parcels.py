import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from realyield.llm import parcels
from realyield.llm.batches import map_batches
from tests.support import rows

INT64_VALUES = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [-1, 0, 2**24 - 2, 2**24 - 1, 2**24]
)


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 4), st.integers(0, 30)),
        elements=INT64_VALUES,
    )
)
def test_serialization_round_trip(records):
    assert np.array_equal(
        parcels.deserialize_records(parcels.serialize_records(records)), records
    )


@pytest.mark.parametrize("fan_out", [100, 3])
def test_direct_and_multi_stage_shuffles_partition_records_by_hash(spark, fan_out):
    router = parcels.ShardRouter(11, fan_out)

    def partition_batches(batches):
        return (
            router.deal(batch["id"].to_numpy(), batch["id"].to_numpy()[None])
            for batch in batches
        )

    def deserialize_batches(batches):
        return ({"id": records[0]} for records in parcels.iter_record_batches(batches))

    shuffled_df = map_batches(
        router.deliver(
            map_batches(spark.range(-50, 500), partition_batches, parcels.PARCEL_SCHEMA)
        ),
        deserialize_batches,
        "id long",
    )
    assert rows(shuffled_df.withColumn("shard", F.spark_partition_id())) == [
        (n, n % 11) for n in range(-50, 500)
    ]
