import pytest

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.specs import FeatureSpec, Parallelism


def test_feature_order_is_categorical_then_numeric_then_flags():
    assert VIEWING.numbers == (
        "watch_duration_minutes",
        "progress_percentage",
        "age",
        "monthly_spend",
    )
    assert VIEWING.features == (*VIEWING.categories, *VIEWING.numbers, "is_active_num")
    assert (
        len(CONNECTIONS.columns),
        len(CONNECTIONS.numbers),
        len(CONNECTIONS.features),
    ) == (42, 37, 41)
    assert CONNECTIONS.features[3:6] == ("land", "duration", "src_bytes")


@pytest.mark.parametrize(
    ("roles", "complaint"),
    [
        ({"columns": ("x", "y"), "label": "z"}, "not among the columns: z"),
        (
            {"columns": ("x", "y"), "label": "y", "categories": ("y",)},
            "exactly one role",
        ),
        ({"columns": ("x", "X", "y"), "label": "y"}, "name of its own"),
        (
            {"columns": ("x", "x_num", "y"), "label": "y", "flags": ("x",)},
            "name of its own",
        ),
        ({"columns": ("a.b", "y"), "label": "y"}, "dots"),
        ({"columns": ("y",), "label": "y"}, "must be a feature"),
    ],
)
def test_feature_spec_rejects_invalid_column_roles(roles, complaint):
    with pytest.raises(ValueError, match=complaint):
        FeatureSpec(**roles)


def test_partition_count_is_cores_times_tasks_with_lower_bound(spark):
    cores = spark.sparkContext.defaultParallelism
    assert Parallelism().partitions(spark) == 2 * cores
    assert (
        Parallelism(tasks_per_core=3, min_partitions=1).partitions(spark) == 3 * cores
    )
    assert (
        Parallelism(tasks_per_core=1, min_partitions=80, cores=3).partitions(spark)
        == 80
    )
    with pytest.raises(ValueError, match="positive"):
        Parallelism(tasks_per_core=0)
