import pytest

from tallyhouse.session import (
    SHUFFLE_PARTITIONS_KEY,
    choose_shuffle_partitions,
    settings,
)
from tallyhouse.sources.raw import RawTables


@pytest.fixture
def unset(spark):
    """Yield the session with the shuffle partition count unset."""
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "1"}):
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        yield spark


@pytest.mark.parametrize(("terabytes", "partitions"), [(1, 16_384), (100, 100_000)])
def test_shuffle_partitions_scale_with_input_size(unset, terabytes, partitions):
    assert choose_shuffle_partitions(unset, lambda: terabytes * 2**40) == partitions


def test_small_input_in_local_mode_uses_one_partition_per_core(unset, small_dir):
    partitions = choose_shuffle_partitions(
        unset, RawTables(unset, small_dir).batch_bytes
    )
    assert partitions == unset.sparkContext.defaultParallelism


def test_explicit_shuffle_partition_count_is_preserved(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        assert choose_shuffle_partitions(spark, lambda: 2**40) == 3
