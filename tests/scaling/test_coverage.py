from casemill.vocabulary import queries


def test_procedure_vocabulary_coverage_partitions_scale_with_input(
    assert_tasks_follow_input,
):
    assert_tasks_follow_input(queries.procedure_vocabulary_coverage)


def test_procedure_vocabulary_coverage_aggregation_scales_with_input(
    assert_reduction_follows_input,
):
    assert_reduction_follows_input(queries.procedure_vocabulary_coverage)
