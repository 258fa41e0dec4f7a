import numpy as np
import pytest

from casemill.errors import OutputError, SourceError
from casemill.llm.language import LanguageModel
from casemill.llm.saving import load_model, save_model
from casemill.llm.toxicity import ToxicityModel


def test_empty_models_round_trip(spark, tmp_path):
    empty_model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    save_model(spark, empty_model, f"{tmp_path}/toxicity.json")
    save_model(spark, LanguageModel(), f"{tmp_path}/language.json")

    loaded = load_model(spark, f"{tmp_path}/toxicity.json")

    assert (loaded.terms.dtype, loaded.weights.shape, loaded.bias) == (
        np.uint64,
        (0,),
        -np.inf,
    )
    assert load_model(spark, f"{tmp_path}/language.json") == LanguageModel()


def test_non_model_files_are_not_overwritten_or_loaded(spark, tmp_path):
    invalid_path = tmp_path / "other.json"
    # Synthetic file that follows the model format but names an unsupported class.
    invalid_path.write_text(content := '{"kind": "Popen", "fields": {}}')

    with pytest.raises(OutputError):
        save_model(spark, LanguageModel(), str(invalid_path))
    for path in (invalid_path, tmp_path / "absent.json"):
        with pytest.raises(SourceError):
            load_model(spark, str(path))
    assert invalid_path.read_text() == content
