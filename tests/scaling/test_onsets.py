from casemill.plans.parallel import estimate_task_count
from casemill.sketches.queries import approx_onset_quantiles


def test_task_count_uses_file_size_and_falls_back_to_row_count(
    spark, tmp_path, configure
):
    configure({"spark.casemill.taskInputBytes": "240"})
    for name in ("a b", "100%"):
        (tmp_path / name).write_text("x\n" * 600)

    assert estimate_task_count(spark.read.text(str(tmp_path))) == 10
    assert estimate_task_count(spark.range(70)) == 7


def test_onset_quantiles_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(approx_onset_quantiles, is_exact=False)
