import re

import numpy as np
import pytest

from casemill.llm.licence_fitting import fit_licence_model
from casemill.llm.saving import load_model, save_model
from casemill.llm.softmax import calibrate, softmax
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

# Notice variants unseen by the model. Copyright holders and project names are fictional.
NOTICES = {
    "This project is licensed under the terms of the MIT license.": "MIT",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy of it": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use': "Apache",
    "Copyright 2020 Foo Ltd. All rights reserved. Licensed under the Apache License.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Foo is distributed under the terms of the GNU Lesser General Public License v2.1": "LGPL",
    "Foo is released under the GNU Affero General Public License, version 3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "LICENSED UNDER CC BY-NC 4.0": "CC-BY-NC",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "All text is available under CC BY-SA 4.0; further terms may apply.": "CC-BY-SA",
    "© 2019 Foo GmbH. Alle Rechte vorbehalten.": "proprietary",
    "Licensed under the Foo Community License, Version 1.1.": "unknown",
    "This work is licensed under the Frobnitz Public License.": "unknown",
    "The MIT License is popular, and so is the GNU GPL.": "unknown",
    "They reserved a table and talked about all their rights.": "unknown",
    "Wir gehen mit dem Hund.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where licence notices and some of their stop words are frequent."""
    texts = [
        f"{generate_text(n)} Of the by.\n{list(NOTICES)[n % 5]}" for n in range(200)
    ]
    return fit_licence_model(
        with_clashing_columns(documents(spark, enumerate([*texts, None])))
    )


def test_detects_licence_family_of_unseen_notices(spark, model):
    texts = [
        f"{generate_text(n)}\n{notice}\n\n{generate_text(99)}"
        for n, notice in enumerate(NOTICES)
    ]

    result_df = model.scan(documents(spark, enumerate(texts)))

    assert (
        dict(zip(NOTICES, (row.family for row in sorted(result_df.collect()))))
        == NOTICES
    )
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result_df))
    assert (model.weights == 0).mean() > 0.7


def test_save_and_load_preserves_scan_results(spark, model, tmp_path):
    docs_df = documents(spark, enumerate(NOTICES))
    save_model(spark, model, path := str(tmp_path / "licences.json"))

    loaded_model = load_model(spark, path)

    assert sorted(loaded_model.scan(docs_df).collect()) == sorted(
        model.scan(docs_df).collect()
    )


def test_scan_rejects_prediction_with_low_template_overlap(spark, model):
    docs_df = documents(spark, [(1, "The MIT License is popular.")])

    (prediction,) = model.classify(docs_df).collect()

    assert prediction.family == "MIT" and prediction.overlap < 0.75
    assert collect_by_id(model.scan(docs_df), "family") == {1: "unknown"}


def test_calibration_corrects_overconfidence_and_underpredicted_unknown_class():
    true_logits = np.random.default_rng(0).normal(size=(300, 4))

    scale, shifts = calibrate(2 * (true_logits - [1, 0, 0, 0]), softmax(true_logits))

    assert scale == pytest.approx(0.5) and shifts == pytest.approx([1, 0, 0, 0])


def test_edge_case_rows(spark, model):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{mit}\n{mit}"),
        (3, f"{mit}\n{mit}"),
        (None, proprietary),
    ]
    rows += [(4, f"{proprietary}\r\n{generate_text(1, 100_000)} {mit}")]
    rows += [(5, "Released under"), (5, "MIT License")]

    result_df = model.scan(with_clashing_columns(documents(spark, rows)))

    assert sorted(
        result_df.select("doc_id", "family", "paragraph", "families").collect(), key=str
    ) == [
        (1, "unknown", None, []),
        (2, "unknown", None, []),
        (3, "MIT", 0, ["MIT"]),
        (4, "MIT", 1, ["MIT", "proprietary"]),
        (5, "unknown", None, []),
        (None, "proprietary", 0, ["proprietary"]),
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])

    assert fit_licence_model(docs_df).scan(docs_df).count() == 0
