from casemill.sources import profile
from tests.building import as_set


def test_consecutive_integers_are_packed_64_per_row(spark):
    assert (
        profile._pack_distinct_values(profile._values("t", spark.range(6400))).count()
        == 100
    )


def test_profile_is_exact_over_full_int64_range(spark):
    int64_min, int64_max = -(2**63), 2**63 - 1
    values = [(int64_min, -65), (int64_max, -1), (63, -64), (64, -1), (None, -2)]

    profile_df = profile.profile_columns(
        {"t": spark.createDataFrame(values, "a long, b long")}
    )

    assert as_set(profile_df) == {
        ("t", "a", 5, 1, 4, str(int64_min), str(int64_max)),
        ("t", "b", 5, 0, 4, "-65", "-1"),
    }
