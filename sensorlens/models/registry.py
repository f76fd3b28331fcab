"""Model registry that tracks each named model's versions and its current serving version."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.models.trees import TreeModel
from sensorlens.schema import MODEL_VERSIONS_SCHEMA, to_ddl
from sensorlens.session import create_small_df
from sensorlens.sources.folders import Folder
from sensorlens.stores.table import Table

MAIN_MODEL = "bearing_risk"
# Default serving version of the main model, used until another version is promoted.
SERVING_VERSION = 3

_ENTRY_SCHEMA = to_ddl(MODEL_VERSIONS_SCHEMA | {"run_id": "string"})


class UnknownModel(LookupError):
    """Raised when a model name or version is not in the registry."""


class ModelRegistry:
    """Registry of the model versions stored at ``location`` plus those in the read-only ``inherited`` table."""

    def __init__(
        self, spark: SparkSession, location: str, inherited: DataFrame | None = None
    ):
        self._spark = spark
        self._inherited = inherited
        self._versions = Table(spark, f"{location}/versions")
        self._drafts = Folder(spark, f"{location}/drafts")
        self.decisions = Table(spark, f"{location}/decisions")

    def catalog(self) -> dict[str, list[int]]:
        """Return the versions of every model in numeric order."""
        versions_by_name: dict[str, list[int]] = {}
        for name, version in sorted(
            self._entries()
            .select("model_name", F.col("model_version").cast("int"))
            .collect()
        ):
            versions_by_name.setdefault(name, []).append(version)
        return versions_by_name

    def versions(self, name: str) -> list[int]:
        if versions := self.catalog().get(name):
            return versions
        raise UnknownModel(f"no model named {name} is registered")

    def load(self, name: str, version: int) -> TreeModel:
        return self.load_all([(name, version)])[0]

    def load_newest(self, name: str) -> TreeModel:
        return self.load(name, self.versions(name)[-1])

    def load_every_version(self, name: str) -> list[TreeModel]:
        return self.load_all((name, version) for version in self.versions(name))

    def load_all(self, model_keys: Iterable[tuple[str, int]]) -> list[TreeModel]:
        keys_by_uri = {
            f"{name}/{version}": (name, version) for name, version in model_keys
        }
        nodes_by_uri = dict(
            self._entries()
            .where(F.col("model_uri").isin(list(keys_by_uri)))
            .select("model_uri", "nodes")
            .collect()
        )
        if missing_uris := [uri for uri in keys_by_uri if uri not in nodes_by_uri]:
            raise UnknownModel(f"not registered: {', '.join(missing_uris)}")
        return [
            TreeModel.from_rows(nodes_by_uri[uri], name, version)
            for uri, (name, version) in keys_by_uri.items()
        ]

    def version_of_run(self, name: str, run_id: str) -> int | None:
        return self._versions.properties().get(f"{name}/{run_id}")

    def draft(self, run_id: str) -> TreeModel | None:
        """Load the draft model saved by a run, if any, whether or not it was registered."""
        filename = _draft_filename(run_id)
        return (
            TreeModel.from_rows(json.loads(self._drafts.read_text(filename)))
            if self._drafts.has(filename)
            else None
        )

    def save_draft(self, run_id: str, model: TreeModel) -> None:
        """Save a run's model as a draft unless one exists. Drafts are unversioned and read only by their own run."""
        if not self._drafts.has(_draft_filename(run_id)):
            self._drafts.create_text(_draft_filename(run_id), json.dumps(model.nodes))

    def register(self, name: str, model: TreeModel, run_id: str) -> int:
        """Atomically register a model as the next version. Idempotent: a repeated run gets its existing version."""
        if (version := self.version_of_run(name, run_id)) is None:
            version = max(self.catalog().get(name, [0])) + 1
            now = datetime.now(UTC).replace(tzinfo=None)
            entry = (
                f"{name}/{version}",
                name,
                str(version),
                now,
                [node._asdict() for node in model.nodes],
                run_id,
            )
            self._versions.append(
                create_small_df(self._spark, [entry], _ENTRY_SCHEMA),
                properties={f"{name}/{run_id}": version},
            )
        return version

    def in_service(self, name: str) -> int | None:
        default_version = (
            SERVING_VERSION
            if name == MAIN_MODEL and self._inherited is not None
            else None
        )
        return self.decisions.properties().get(name, default_version)

    def resolve(self, model_ref: str) -> TreeModel:
        """Resolve ``name/version`` to that pinned version, or a bare name to its serving version."""
        name, _, pinned_version = model_ref.rpartition("/")
        if name and pinned_version.isdecimal():
            return self.load(name, int(pinned_version))
        if (version := self.in_service(model_ref)) is None:
            raise UnknownModel(f"no version of {model_ref} is in service")
        return self.load(model_ref, version)

    def resolve_once(self, model_ref: str, location: str) -> TreeModel:
        """Resolve and pin ``model_ref`` on the first run of the job at ``location``, ignoring later promotions."""
        folder = Folder(self._spark, location)
        if not folder.has("model"):
            resolved = self.resolve(model_ref)
            folder.create_text("model", f"{resolved.name}/{resolved.version}")
        pinned = self.resolve(folder.read_text("model"))
        if model_ref not in (pinned.name, f"{pinned.name}/{pinned.version}"):
            raise UnknownModel(
                f"{location} is served by {pinned.name}/{pinned.version}; {model_ref} needs a new folder"
            )
        return pinned

    def record_decision(
        self,
        name: str,
        decision: DataFrame,
        serving_version: int | None,
        decision_id: str,
    ) -> None:
        """Atomically record a promotion decision and the resulting serving version."""
        self.decisions.append(decision, decision_id, properties={name: serving_version})

    def _entries(self) -> DataFrame:
        if self._inherited is not None and not self._versions.exists:
            return self._inherited
        entries = self._versions.read(
            like=create_small_df(self._spark, [], _ENTRY_SCHEMA)
        )
        return (
            entries
            if self._inherited is None
            else entries.unionByName(self._inherited, allowMissingColumns=True)
        )


def _draft_filename(run_id: str) -> str:
    return f"{quote(run_id, safe='')}.json"
