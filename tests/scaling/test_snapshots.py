from casemill.maintenance.releases import MatrixSnapshot
from tests.building import as_set
from tests.comparing import get_physical_plan


def test_matrices_are_compared_by_row_without_broadcast(spark, tmp_path):
    def write_matrix(name: str, text: str) -> str:
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text(text.replace(" ", "\t"))
        return str(tmp_path / name)

    # Synthetic labels.
    snapshot = MatrixSnapshot(
        spark, {"s": write_matrix("old", "person_id a b\n1 NA NA\n2 1 0\n")}
    )
    new_paths = {"s": write_matrix("s", "person_id b a c\n1 1 NA 0\n3 0 1 NA\n")}

    diff_df = snapshot.compared_with(
        new_paths | {"t": write_matrix("t", "person_id a\n1 0\n")}
    )

    assert as_set(diff_df) == {
        ("s", "a", 1, None, "same"),
        ("s", "b", 1, 1, "changed"),
        ("s", "c", 1, 0, "added"),
        ("s", "a", 3, 1, "added"),
        ("s", "b", 3, 0, "added"),
        ("s", "c", 3, None, "added"),
        ("t", "a", 1, 0, "added"),
    }
    assert "Broadcast" not in get_physical_plan(diff_df)
