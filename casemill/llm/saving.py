"""Save and load fitted models so that multiple corpora can be scored consistently.

Models are stored as small JSON files on any file system Spark supports. Unlike unpickling, loading
a model never executes code from the file.
"""

from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from casemill.errors import OutputError, SourceError
from casemill.llm.kernels.bytenet import ByteNet
from casemill.llm.language import LanguageModel
from casemill.llm.licences import LicenceModel
from casemill.llm.toxicity import ToxicityModel
from casemill.sources import files

Model = LanguageModel | LicenceModel | ToxicityModel

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (ByteNet, LanguageModel, LicenceModel, ToxicityModel)
}


def _serialize_value(value: Any) -> Any:
    if type(value) in _MODEL_CLASSES.values():
        fields = {name: _serialize_value(field) for name, field in vars(value).items()}
        return {"kind": type(value).__name__, "fields": fields}
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, list | tuple):
        return [_serialize_value(item) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _restored(value: Any) -> Any:
    match value:
        case {"kind": class_name, "fields": fields} if class_name in _MODEL_CLASSES:
            model = object.__new__(_MODEL_CLASSES[class_name])
            vars(model).update(
                {name: _restored(field) for name, field in fields.items()}
            )
            return model
        case {"dtype": dtype, "shape": shape, "values": values}:
            return np.array(values, dtype).reshape(shape)
        case list():
            return tuple(map(_restored, value))
    return value


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model atomically to a new file. Raises `OutputError` if `path` already exists."""
    if files.exists(spark, path):
        raise OutputError(f"{path} exists already")
    files.write_marker(spark, path, _serialize_value(model))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model. Its predictions are identical to those of the original."""
    model = _restored(files.read_marker(spark, path))
    if not isinstance(model, Model):
        raise SourceError(f"There is no model at {path}")
    return model
