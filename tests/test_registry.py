"""Tests for model version lookup, validation, saving and loading."""

import numpy as np
import pytest

from gameform.models.network import Network
from gameform.models.registry import Model, ModelUnavailable, Registry
from gameform.operators.scaling import Scaler
from gameform.schema import ATTACK
from gameform.sources.feeds import MODEL_FILES, MODEL_VERSIONS
from tests.samples import make_feed_df, lookup, make_model_file, version

SCALER = Scaler(("a", "b"), (0.0, 1.0), (2.0, 3.0))


@pytest.fixture(scope="module")
def registry(spark):
    ragged, mismatched = (
        make_model_file(name, "att", 15, 4, 1) for name in ("ragged", "unchained")
    )
    ragged["layers"][0]["kernel"][3].pop()
    mismatched["layers"][1]["kernel"].pop()
    files = [
        make_model_file("good", "att", 15, 4, 1),
        make_model_file("narrow", "att", 14, 4, 1),
        make_model_file("forked", "att", 15, 2),
        make_model_file("hollow", "att"),
        make_model_file("foreign", "other", 15, 1),
        ragged,
        mismatched,
    ]
    versions = [
        version(file["model_id"], file["model_name"], on=1) for file in files[2:]
    ]
    versions += [
        version("good", "att", 2),
        version("narrow", "att", 2),
        version("lost", "def", 1),
    ]
    files.append(make_model_file("stray", "def", 17, 1))
    return Registry(
        make_feed_df(spark, MODEL_VERSIONS, versions),
        make_feed_df(spark, MODEL_FILES, files),
    )


def test_audit_detects_all_error_states(registry):
    assert lookup(registry.audit(), "model_id", "state", "inputs", "parameters") == {
        "good": ("ok", 15, 69),
        "narrow": ("bad_shape", 14, 65),
        "forked": ("bad_shape", 15, 32),
        "hollow": ("bad_shape", 0, 0),
        "foreign": ("bad_shape", 15, 16),
        "ragged": ("bad_shape", 15, 68),
        "unchained": ("bad_shape", 15, 68),
        "lost": ("no_file", None, None),
        "stray": ("unregistered", 17, 18),
    }


@pytest.mark.parametrize(
    "model_id", ["unknown", "lost", "stray", "forked", "hollow", "ragged", "unchained"]
)
def test_load_raises_for_invalid_version(registry, model_id):
    with pytest.raises(ModelUnavailable):
        registry.load(model_id)


def test_latest_version_must_exist_and_match_model_family(registry):
    assert registry.load_newest("att").model_id == "narrow"
    with pytest.raises(ModelUnavailable, match="takes 14 inputs"):
        registry.load_for(ATTACK)
    with pytest.raises(ModelUnavailable, match="no version"):
        registry.load_newest("ATT")


def test_loads_versions_in_size_limited_batches(registry):
    batches = registry.load_in_lots(["good", "narrow", "foreign"], lot_weights=100)
    assert [sorted(batch) for batch in batches] == [["foreign", "good"], ["narrow"]]


def test_saved_version_becomes_latest_and_round_trips(spark, registry, warehouse):
    future_versions_df = make_feed_df(
        spark, MODEL_VERSIONS, [version("good", "att", on=40_000)]
    )
    warehouse.models.adopt(Registry(future_versions_df, registry.files))
    model = Model.new(Network.fresh((2, 5, 1), seed=1), SCALER)
    warehouse.models.save("att", model)

    stored = warehouse.models.registry()
    latest = stored.load_newest("att")
    assert (latest.model_id, latest.network.widths) == (model.model_id, (2, 5, 1))
    assert np.array_equal(latest.network.weights, model.network.weights)
    assert np.array_equal(
        *(reg.load("good").network.weights for reg in (stored, registry))
    )
    assert (latest.scaler, stored.load("good").scaler) == (SCALER, None)


def test_loads_stored_layers_by_id_regardless_of_shape(registry, warehouse):
    malformed_ids = ["forked", "hollow", "ragged"]
    warehouse.models.adopt(registry)
    stored = warehouse.models.registry()
    expected = lookup(registry.files, "model_id", "layers")
    assert lookup(stored.load_stored(malformed_ids), "model_id", "layers") == {
        key: expected[key] for key in malformed_ids
    }
    with pytest.raises(ModelUnavailable, match="'lost', 'unknown'"):
        stored.load_stored(["good", "lost", "unknown"])


def test_model_aligns_features_by_name():
    model = Model.new(Network.fresh((2, 5, 1), seed=1), SCALER)
    reordered = model.taking(("b", "a"))
    features = np.array([[0.2, 0.9], [1.0, 0.0]])
    assert reordered.scaler == Scaler(("b", "a"), (1.0, 0.0), (3.0, 2.0))
    assert reordered.network.predict(features[:, ::-1]) == pytest.approx(
        model.network.predict(features)
    )
    with pytest.raises(ModelUnavailable, match="does not take"):
        model.taking(("a", "c"))
