"""Job workspace: the landing zone inputs and the shared output directory."""

import hashlib
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorlens.models.registry import ModelRegistry
from sensorlens.operators.labels import assign_device_splits, build_training_set
from sensorlens.session import materialize, new_scratch_path
from sensorlens.sources.folders import Folder
from sensorlens.sources.landed import DataLocation, Landed
from sensorlens.stores.datasets import DatasetStore
from sensorlens.stores.feature_store import FeatureStore
from sensorlens.stores.run_log import RunLog
from sensorlens.stores.table import Table

log = logging.getLogger(__name__)


def make_run_name(job: str, *settings: object) -> str:
    """Return a deterministic run name built from the job name and a hash of its settings."""
    return f"{job}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"


class Workspace(Landed):
    """A job's inputs and outputs. Jobs with the same ``out_dir`` share datasets, features, models and the run log."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        out_dir: str | None = None,
        time_formats: Sequence[str] = (),
    ):
        super().__init__(spark, data, time_formats)
        self._out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        """The configured output directory, or a temporary one that is removed when the application exits."""
        if self._out_dir:
            return str(self._out_dir).rstrip("/")
        scratch_path = new_scratch_path(self.spark, "workspace")
        Folder(self.spark, scratch_path).create().remove_on_exit()
        return scratch_path

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def output(self, name: str, **options: object) -> Table:
        return Table(self.spark, self.path(name), **options)

    @cached_property
    def datasets(self) -> DatasetStore:
        return DatasetStore(self.spark, self.path("datasets"))

    @cached_property
    def feature_store(self) -> FeatureStore:
        return FeatureStore(self.spark, self.path("features"))

    @cached_property
    def registry(self) -> ModelRegistry:
        inherited_versions = self.model_versions if self.has("model_versions") else None
        return ModelRegistry(self.spark, self.path("models"), inherited_versions)

    @cached_property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("runs"))

    def labelled(self, split: str | None = None) -> DataFrame:
        """Return labelled features for ``split``, or both splits by default. Other devices are not computed."""
        return build_training_set(self.readings, self.labels, self._splits(split))

    def labelled_datasets(
        self, name: str | None, version: int | None, split: str | None = None
    ) -> DataFrame:
        """Like :meth:`labelled`, but read from published datasets. History and labels are scoped to each dataset version."""
        readings = self.datasets.read(name, version, "readings").withColumnRenamed(
            "line_no", "row_id"
        )
        labels = self.datasets.read(name, version, "labels").withColumnRenamed(
            "line_no", "label_id"
        )
        return build_training_set(
            readings,
            labels,
            self._splits(split),
            scope=["dataset_name", "dataset_version"],
        )

    def _splits(self, split: str | None) -> DataFrame:
        splits = assign_device_splits(self.devices)
        return splits if split is None else splits.where(splits.split == split)

    def stored_splits(self) -> DataFrame:
        """Materialize the labelled features, partitioned by split so each can be read independently."""
        return materialize(self.labelled(), partition_by="split")

    @contextmanager
    def run(self, job: str, run_id: str | None, *settings: object) -> Iterator[str]:
        """Yield the job's run ID, using ``run_id`` if provided.

        Otherwise, runs with the same settings get a sequence number that advances only when the block succeeds.
        Rerunning a command therefore resumes an interrupted run, or starts a new one if the last run completed.
        """
        if run_id:
            yield run_id
            return
        run_name = make_run_name(job, self._data, *settings)
        finished_runs = Folder(self.spark, self.path(f"finished_runs/{run_name}"))
        run_id = f"{run_name}-{len(finished_runs.names()) + 1}"
        log.info("this is run %s", run_id)
        yield run_id
        finished_runs.create_text(run_id, "")
