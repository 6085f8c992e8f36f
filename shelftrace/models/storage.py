"""Model persistence. A model is saved to a store in the same commit as the tables produced with it."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from shelftrace.models.forest import ForestModel
from shelftrace.models.linear import LinearModel
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.sources.store import Store

Model = LinearModel | ForestModel

MODEL_TABLE = "model"


def save_model(store: Store, model: Model, **tables: DataFrame) -> Store:
    """Commit a model and ``tables`` together and return the new store version.

    The model's metadata is written to the ``model`` table.
    """
    if isinstance(model, ForestModel):
        forest_dir = f"forests/{uuid.uuid4().hex}"
        model.forest.save(f"{store.path}/{forest_dir}")
        model_type = "forest"
        params = {"inputs": model.inputs, "folder": forest_dir}
    else:
        model_type, params = "linear", asdict(model)
    metadata_df = create_local_dataframe(
        store.spark,
        [(model_type, json.dumps(params))],
        "kind string, parameters string",
    )
    return store.save(**{MODEL_TABLE: metadata_df}, **tables)


def load_model(store: Store) -> Model:
    """Load the most recently saved model from the store."""
    model_type, params_json = store.read(MODEL_TABLE).first()
    params = json.loads(params_json)
    if model_type == "linear":
        return LinearModel(**params)
    forest = RandomForestRegressionModel.load(f"{store.path}/{params['folder']}")
    return ForestModel(tuple(params["inputs"]), forest)
