"""Test models against optimality conditions, held-out data and synthetic ground truth."""

import io
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casemill import Source, SourceStore, Study
from casemill.kernels.logistic import minimise_log_loss, compute_moments
from casemill.models import queries, subtypes
from casemill.models.null_models import PENALTY, TERMS
from casemill.models.suggestions import suggest_concepts
from tests.awkward import TRAITS
from tests.building import build_tables, write_folder, read_output_parts
from tests.comparing import run_reference_sql


def test_ancestry_model_meets_nearest_centroid_baseline(spark, data_dir, tmp_path):
    people = queries.ancestry_imputation(spark, data_dir, str(tmp_path)).toPandas()

    raw = pd.read_parquet(f"{data_dir}/ancestry_preds.parquet").dropna(
        subset="pca_features"
    )
    valid = raw[[len(v) == 10 and np.isfinite(v).all() for v in raw.pca_features]]
    min_features = valid.groupby("research_id").pca_features.agg(
        lambda values: min(map(tuple, values))
    )
    vectors = pd.DataFrame(min_features[people.person_id].tolist())
    train = people.fold == "train"
    test = people.fold == "test"
    label_freqs = people.known_label[train].value_counts(normalize=True)
    centroids = (
        vectors[train]
        .groupby(people.known_label)
        .mean()
        .loc[label_freqs.index[label_freqs >= 0.02]]
    )
    distances = np.linalg.norm(
        vectors[test].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    baseline = (
        centroids.index[distances.argmin(axis=1)] == people.known_label[test]
    ).mean()
    accuracy = (people.predicted_label == people.known_label)[test].mean()

    assert sorted(people.person_id) == list(min_features.index)
    assert test.sum() >= 200 and accuracy >= baseline - 0.01
    reported = pd.read_csv(
        io.StringIO(read_output_parts(tmp_path / "accuracy")[0]), sep="\t"
    )
    assert reported.accuracy[0] == pytest.approx(accuracy)


def test_ancestry_folds_and_labels(spark, awkward_dir):
    people = (
        queries.ancestry_imputation(spark, awkward_dir)
        .toPandas()
        .set_index("person_id")
    )

    known_labels = (
        run_reference_sql("ancestry_labels", awkward_dir)
        .dropna()
        .groupby("person_id")
        .ancestry_pred.min()
    )
    for person, row in people.iterrows():
        assert row.known_label == known_labels.get(person)
        expected_fold = "test" if person % 5 == 0 else "train"
        assert row.fold == (expected_fold if person in known_labels else "unlabelled")
    assert set(people.predicted_label) <= set(
        people.known_label[people.fold == "train"]
    )
    assert people.index.is_unique and people.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    ("person", "predicted"), [(5, (None, None)), (6, ("eur", 1.0))]
)
def test_ancestry_with_zero_or_one_training_row(spark, tmp_path, person, predicted):
    row = {"research_id": person, "ancestry_pred": "eur", "pca_features": [0.5] * 10}

    result = queries.ancestry_imputation(
        spark, write_folder(tmp_path, {"ancestry_preds": [row]})
    )

    assert result.first()[3:] == predicted


def test_every_ancestry_label_is_learned(spark, tmp_path, as_if_large):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(150, 10)), 10, axis=0) + rng.normal(
        0, 0.01, (1500, 10)
    )
    rows = [
        {
            "research_id": person,
            "ancestry_pred": f"group {person // 10}",
            "pca_features": vector,
        }
        for person, vector in enumerate(vectors.tolist())
    ]

    result = queries.ancestry_imputation(
        spark, write_folder(tmp_path, {"ancestry_preds": rows})
    )

    assert (
        result.where("predicted_label = known_label AND confidence > 0.99").count()
        == 1500
    )


def compute_newton_step(design_matrix, outcomes, betas):
    """Return the absolute Newton step, which approximates the error in `betas` near the minimum."""
    ridge = np.r_[0, np.full(len(betas) - 1, 2 * PENALTY)]
    probs = (1 + np.tanh(design_matrix @ betas / 2)) / 2
    hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.diag(ridge)
    return np.abs(
        np.linalg.solve(hessian, design_matrix.T @ (probs - outcomes) + ridge * betas)
    )


def test_null_models_converge_to_the_minimum(spark, awkward_dir, as_if_large):
    fitted = queries.covariate_null_models(spark, awkward_dir).toPandas()

    people = (
        run_reference_sql("statuses", awkward_dir)
        .merge(run_reference_sql("covariate_export", awkward_dir))
        .dropna()
    )
    n_expected = 0
    for phenotype, group in people.assign(intercept=1).groupby("phenotype_id"):
        class_counts = (group.status == 1).sum(), (group.status == 0).sum()
        if min(class_counts) >= 20:
            n_expected += len(TERMS)
            model = (
                fitted[fitted.phenotype_id == phenotype]
                .set_index("term")
                .loc[list(TERMS)]
            )
            assert set(zip(model.n_cases, model.n_controls)) == {class_counts}
            betas = model.coefficient.to_numpy()
            step = compute_newton_step(
                group[list(TERMS)].to_numpy(float), group.status.to_numpy(), betas
            )
            assert (step <= np.maximum(1e-4 * np.abs(betas), 1e-7)).all(), phenotype
    assert len(fitted) == n_expected > 0


@pytest.mark.parametrize("n_people", [50, 100_000])
def test_newton_converges_with_constant_covariates_and_perfect_separation(n_people):
    ages = np.random.default_rng(1).integers(18, 90, n_people)
    design_matrix = np.column_stack(
        [np.ones(n_people), ages, np.ones(n_people), np.zeros(n_people), ages % 2]
    )
    cases = np.column_stack([ages > 50, ages % 2 == 1]).astype(float)

    betas = minimise_log_loss(
        lambda models, betas: compute_moments(
            design_matrix, cases[:, models], 1 - cases[:, models], betas
        ),
        cases.sum(axis=0) / (1 - cases).sum(axis=0),
        design_matrix.shape[1],
        PENALTY,
    )

    for model_betas, outcomes in zip(betas, cases.T):
        step = compute_newton_step(design_matrix, outcomes, model_betas)
        assert (step <= np.maximum(1e-4 * np.abs(model_betas), 1e-7)).all()


def auc(scores: pd.Series, status: pd.Series) -> float:
    n_cases = (status == 1).sum()
    n_controls = (status == 0).sum()
    return (scores.rank()[status == 1].sum() - n_cases * (n_cases + 1) / 2) / (
        n_cases * n_controls
    )


def test_case_scores_outperform_concept_count_baseline_on_test_fold(
    spark, data_dir, tmp_path
):
    scored = queries.case_probability(spark, data_dir, str(tmp_path)).toPandas()

    person_concepts = run_reference_sql("dated_events", data_dir)[
        ["person_id", "concept_id"]
    ].drop_duplicates()
    case_sets = run_reference_sql("concept_sets", data_dir).query("role == 'case'")
    parts = (
        pd.read_csv(io.StringIO(text), sep="\t")
        for text in read_output_parts(tmp_path / "test_auc")
    )
    reported_auc = pd.concat(parts).set_index("phenotype_id").auc
    auc_gains = []
    for phenotype, test in (
        scored[scored.fold == "test"].dropna().groupby("phenotype_id")
    ):
        if min((test.status == 1).sum(), (test.status == 0).sum()) >= 20:
            defining_concepts = case_sets.concept_id[
                case_sets.phenotype_id == phenotype
            ]
            other_counts = person_concepts[
                ~person_concepts.concept_id.isin(defining_concepts)
            ].person_id.value_counts()
            model_auc = auc(test.case_score, test.status)
            assert reported_auc[phenotype] == pytest.approx(model_auc, abs=1e-12)
            auc_gains.append(
                model_auc - auc(test.person_id.map(other_counts).fillna(0), test.status)
            )
    assert len(auc_gains) >= 10 and np.mean(auc_gains) >= 0.1


def test_case_scores_ignore_test_labels_and_defining_concepts(spark, awkward, tmp_path):
    defining_concept = TRAITS[0][0]
    tables = awkward | {
        "phenotype_library": [
            {
                "phenotype_id": "trait",
                "case_cond": [defining_concept],
                "case_min_age": 45.0,
            },
            {"phenotype_id": "too rare", "case_cond": [999]},
        ]
    }
    # Remove the defining concept from the test fold so that everyone in it becomes a control.
    filtered_events = [
        event
        for event in tables["condition_occurrence"]
        if event["condition_concept_id"] != defining_concept
        or (event["person_id"] or 0) % 5
    ]
    folder = write_folder(tmp_path / "before", tables)
    before, after = (
        queries.case_probability(spark, path)
        .toPandas()
        .sort_values("person_id", ignore_index=True)
        for path in (
            folder,
            write_folder(
                tmp_path / "after", tables | {"condition_occurrence": filtered_events}
            ),
        )
    )

    labels = run_reference_sql("statuses", folder).query("phenotype_id == 'trait'")
    assert before[list(labels)].equals(
        labels.sort_values("person_id", ignore_index=True)
    )
    assert not before.status.equals(after.status)
    assert before.case_score.between(0, 1).all()
    np.testing.assert_allclose(before.case_score, after.case_score, atol=1e-9)


@pytest.fixture(scope="module")
def planted(awkward):
    """Extend the edge-case tables so that each person with a trait has most of its conditions."""
    rng = random.Random(4)
    diagnoses = [
        {
            "person_id": person,
            "condition_concept_id": concept,
            "condition_start_date": date(2020, 1, 1),
        }
        for person in (row["person_id"] for row in awkward["cb_search_person"])
        if person % 7 < len(TRAITS)
        for concept in rng.sample(TRAITS[person % 7], 5)
    ]
    return awkward | {
        "condition_occurrence": awkward["condition_occurrence"] + diagnoses
    }


def test_subtypes_recover_synthetic_traits(spark, awkward, tmp_path):
    """Recover each trait when people have only two or three of its six conditions, plus noise."""
    library = [
        {"phenotype_id": "any procedure", "case_proc": [200]},
        {"phenotype_id": "few", "case_proc": [229], "case_max_age": 45.0},
    ]
    folder = write_folder(tmp_path, awkward | {"phenotype_library": library})

    cases = queries.case_subtypes(spark, folder).toPandas()

    expected = run_reference_sql("final_cases", folder)
    assert sorted(zip(cases.phenotype_id, cases.person_id)) == sorted(
        map(tuple, expected.to_numpy())
    )
    assert set(cases.subtype_no[cases.phenotype_id == "few"]) == {1}
    recovered_traits = set()
    for _, members in cases[cases.phenotype_id == "any procedure"].groupby(
        "subtype_no"
    ):
        assert set(members.subtype_size) == {len(members)} and len(members) >= 20
        assert members.subtype_onset_age.iloc[0] == pytest.approx(
            members.onset_age.mean()
        )
        trait_freqs = (members.person_id % 7).value_counts(normalize=True)
        if trait_freqs.index[0] < len(TRAITS) and trait_freqs.iloc[0] > 0.7:
            assert members.subtype_concepts.iloc[0][0] in TRAITS[trait_freqs.index[0]]
            recovered_traits.add(trait_freqs.index[0])
    assert recovered_traits == set(range(len(TRAITS)))


def test_subtypes_are_inferred_from_all_concepts(
    spark, tmp_path, as_if_large, monkeypatch
):
    """Find seven clusters despite 40 more common noise concepts; keep a uniform cohort unsplit."""
    rng = random.Random(2)
    histories = {}
    for person in range(1800):
        group, is_grouped = person % 7, person < 1400
        concept_pool = (
            range(100 + 6 * group, 106 + 6 * group) if is_grouped else range(100, 142)
        )
        signal_concepts = rng.sample(concept_pool, rng.choice([2, 3]))
        histories[person] = [
            1 if is_grouped else 2,
            *signal_concepts,
            *rng.sample(range(10, 50), 6),
        ]
    tables = build_tables(
        histories, grouped={"case_cond": [1]}, plain={"case_cond": [2]}
    )
    monkeypatch.setattr(subtypes, "_TERMS_PER_FIT", 100)

    study = Study.from_folder(spark, write_folder(tmp_path, tables))
    cases = subtypes.assign_case_subtypes(study, max_subtypes=10).toPandas()

    grouped = cases[cases.phenotype_id == "grouped"]
    contingency = pd.crosstab(grouped.subtype_no, grouped.person_id % 7)
    assert sorted(contingency.idxmax(axis=1)) == list(range(7))
    assert contingency.max(axis=1).sum() >= 0.97 * 1400
    assert (
        set(cases.subtype_no[cases.phenotype_id == "plain"]) == {1}
        and len(cases) == 1800
    )


def test_suggestions_recover_concepts_held_out_of_definitions(spark, data_dir):
    source = Source.from_folder(spark, data_dir)
    case_sets = run_reference_sql("concept_sets", data_dir).query(
        "role == 'case' and domain_id == 'Condition'"
    )
    case_sets = case_sets[
        case_sets.groupby("phenotype_id").concept_id.transform("size").between(20, 300)
    ]
    pairs = run_reference_sql("rollup_pairs", data_dir)
    leaves = case_sets[
        ~case_sets.concept_id.isin(
            pairs.ancestor_id[pairs.ancestor_id != pairs.concept_id]
        )
    ]
    sampled_leaves = leaves[leaves.concept_id % 3 > 0]
    reduced_sets = sampled_leaves.groupby(
        "phenotype_id", as_index=False
    ).concept_id.agg(list)
    reduced_library_df = (
        source["phenotype_library"]
        .join(spark.createDataFrame(reduced_sets), "phenotype_id")
        .withColumns(
            {"case_cond": F.col("concept_id"), "case_cond_icd": F.expr("array('')")}
        )
        .drop("concept_id")
    )

    study = Study(SourceStore(source), reduced_library_df)
    suggestions = suggest_concepts(study, source["concept"], 5).toPandas()

    assert len(suggestions) == 5 * len(reduced_sets) > 100
    assert len(
        suggestions.merge(case_sets, on=["phenotype_id", "concept_id"])
    ) >= 0.7 * len(suggestions)


def test_suggestions_are_ranked_standard_concepts_outside_the_definition(
    spark, planted, tmp_path
):
    library = [
        *planted["phenotype_library"],
        {"phenotype_id": "trait", "case_cond": TRAITS[0][:1]},
    ]
    folder = write_folder(tmp_path, planted | {"phenotype_library": library})

    suggestions = (
        queries.concept_suggestions(spark, folder).toPandas().sort_values("rank")
    )

    join_keys = ["domain_id", "concept_id"]
    assert len(
        suggestions.merge(run_reference_sql("standard_concepts", folder), on=join_keys)
    ) == len(suggestions)
    assert suggestions.merge(
        run_reference_sql("concept_sets", folder).query("role == 'case'")
    ).empty
    for _, ranked in suggestions.groupby("phenotype_id"):
        assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
        assert ranked.score.is_monotonic_decreasing and ranked.score.between(0, 1).all()
    top_suggestions = suggestions.query("phenotype_id == 'trait' and rank <= 5")
    assert set(top_suggestions.concept_id) == set(TRAITS[0][1:])
