from casemill.reports import queries


def test_case_evidence_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(queries.case_evidence)


def test_concept_contribution_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(queries.concept_contribution)


def test_case_evidence_aggregation_scales_with_input(assert_reduction_follows_input):
    assert_reduction_follows_input(queries.case_evidence)


def test_concept_contribution_aggregation_scales_with_input(
    assert_reduction_follows_input,
):
    assert_reduction_follows_input(queries.concept_contribution)
