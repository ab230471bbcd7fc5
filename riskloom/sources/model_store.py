"""Model persistence in a versioned directory or a registry table with one model per row."""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, replace
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import SERVED_MODEL
from riskloom.errors import ModelNotFoundError
from riskloom.models.model import ModelInput, RiskModel
from riskloom.runtime import materialize_columnar
from riskloom.sources.files import HadoopPath
from riskloom.sources.schemas import MODEL_REGISTRY, TREE_NODES

MODELS_PER_GROUP = 32

_NAME_PREFIX = "model-"
_MANIFEST = "model.json"


class ModelStore:
    """Versioned model storage under ``<folder>/model-<name>/<version>``.

    Each version's manifest is written last and atomically. A version without one is incomplete and is never listed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopPath(spark, folder)

    def names(self) -> list[str]:
        entries = [
            entry for entry in self._folder.names() if entry.startswith(_NAME_PREFIX)
        ]
        return [
            name
            for entry in entries
            if self.versions(name := unquote(entry.removeprefix(_NAME_PREFIX)))
        ]

    def versions(self, name: str) -> list[int]:
        """Return the fully written versions of the named model in ascending order."""
        model_dir = self._folder_of(name)
        return sorted(
            int(entry)
            for entry in model_dir.names()
            if (model_dir / entry / _MANIFEST).exists()
        )

    def save(self, model: RiskModel, origin: str | None = None) -> bool:
        """Save a model under its name and version unless that version exists. Return whether it was written."""
        if model.name is None or model.version is None:
            raise ValueError(
                "a model needs a name and a version to be saved; register() assigns them"
            )
        version_dir = self._folder_of(model.name) / str(model.version)
        if (version_dir / _MANIFEST).exists():
            return False
        if not model.is_linear:
            self._spark.createDataFrame(model.nodes, TREE_NODES).coalesce(
                1
            ).write.parquet((version_dir / "nodes").path, "overwrite")
        inputs = [asdict(model_input) for model_input in model.inputs]
        manifest = {
            "family": model.family,
            "intercept": model.intercept,
            "inputs": inputs,
            "origin": origin,
        }
        (version_dir / _MANIFEST).create_text(json.dumps(manifest, indent=2))
        return True

    def register(self, model: RiskModel, name: str, origin: str) -> int:
        """Save a model as the next version of ``name`` and return the version. Idempotent per ``origin``."""
        version = self.version_from(name, origin)
        if version is None:
            version = max(self.versions(name), default=0) + 1
            self.save(replace(model, name=name, version=version), origin)
        return version

    def version_from(self, name: str, origin: str) -> int | None:
        """Return the version of the named model registered by ``origin``, if any."""
        versions_desc = reversed(self.versions(name))
        return next(
            (
                version
                for version in versions_desc
                if self._manifest(name, version)["origin"] == origin
            ),
            None,
        )

    def load(self, name: str = SERVED_MODEL, version: int | None = None) -> RiskModel:
        """Load a version of the named model, defaulting to the latest."""
        candidates = [v for v in self.versions(name) if version in (None, v)]
        if not candidates:
            requested = repr(name) if version is None else f"{name!r} version {version}"
            raise ModelNotFoundError(
                f"{self._folder.path} has no model {requested}; it has {self.names()}"
            )
        manifest = self._manifest(name, candidates[-1])
        inputs = tuple(ModelInput(**fields) for fields in manifest["inputs"])
        model = RiskModel(
            manifest["family"],
            inputs,
            manifest["intercept"],
            name=name,
            version=candidates[-1],
        )
        if model.is_linear:
            return model
        nodes_dir = self._folder_of(name) / str(model.version) / "nodes"
        return replace(
            model,
            nodes=self._spark.read.schema(TREE_NODES).parquet(nodes_dir.path).toArrow(),
        )

    def _folder_of(self, name: str) -> HadoopPath:
        return self._folder / f"{_NAME_PREFIX}{quote(name, safe='')}"

    def _manifest(self, name: str, version: int) -> dict:
        return json.loads(
            (self._folder_of(name) / str(version) / _MANIFEST).read_text()
        )


def load_registry_models(registry: DataFrame) -> dict[int, RiskModel]:
    """Collect a small registry to the driver as models keyed by ``model_id``. Use ``iter_model_batches`` if large."""
    table = registry.toArrow().sort_by("model_id")
    models = {}
    for row, nodes in zip(
        table.drop_columns(["nodes", "registered_at"]).to_pylist(), table["nodes"]
    ):
        models[row["model_id"]] = RiskModel(
            family=row["family"],
            inputs=tuple(ModelInput(**fields) for fields in row["features"]),
            intercept=row["intercept"],
            nodes=pa.Table.from_batches(
                [pa.RecordBatch.from_struct_array(nodes.values)]
            ),
            name=row["model_name"],
            version=row["model_version"],
        )
    return models


def iter_model_batches(registry: DataFrame) -> Iterator[dict[int, RiskModel]]:
    """Yield all registry models in batches of up to ``MODELS_PER_GROUP``. An empty table yields one empty batch."""
    batch = load_registry_models(registry.orderBy("model_id").limit(MODELS_PER_GROUP))
    yield batch
    while len(batch) == MODELS_PER_GROUP:
        remaining_df = registry.filter(F.col("model_id") > max(batch))
        if batch := load_registry_models(
            remaining_df.orderBy("model_id").limit(MODELS_PER_GROUP)
        ):
            yield batch


def map_model_batches(
    registry: DataFrame, func: Callable[[dict[int, RiskModel]], DataFrame]
) -> DataFrame:
    """Union the results of ``func`` over all model batches, materializing each full batch's before loading the next."""
    results = [
        (
            materialize_columnar(func(batch))
            if len(batch) == MODELS_PER_GROUP
            else func(batch)
        )
        for batch in iter_model_batches(registry)
    ]
    return reduce(DataFrame.unionByName, results)


def load_latest_entry(
    registry: DataFrame, name: str = SERVED_MODEL
) -> tuple[int, RiskModel]:
    """Return the ID and model for the latest version of ``name`` in a registry table. No other model is loaded."""
    versions_df = registry.filter(F.col("model_name") == name)
    if not (
        models := load_registry_models(
            versions_df.orderBy(F.desc("model_version"), "model_id").limit(1)
        )
    ):
        raise ModelNotFoundError(f"the registry has no model named {name!r}")
    return models.popitem()


def load_latest_model(registry: DataFrame, name: str = SERVED_MODEL) -> RiskModel:
    return load_latest_entry(registry, name)[1]


def load_served_model(
    spark: SparkSession, path: str, name: str = SERVED_MODEL
) -> RiskModel:
    """Load the latest version of ``name`` from a model store, or a registry table if ``path`` has Parquet files."""
    if any(entry.endswith(".parquet") for entry in HadoopPath(spark, path).names()):
        return load_latest_model(spark.read.schema(MODEL_REGISTRY).parquet(path), name)
    return ModelStore(spark, path).load(name)
