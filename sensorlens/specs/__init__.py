"""Feature set specs, which define a feature set's source, transformer and output schema."""

import json
import pkgutil
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlens.functions.parsing import parse_time
from sensorlens.operators.transformers import KeyedTransformer
from sensorlens.schema import to_ddl
from sensorlens.sources.landed import conform_to_schema

VIBRATION_FEATURES = "bearing_vibration"

# Supported source formats and their default reader options, which a spec can override.
SOURCE_OPTIONS = {
    "csv": {"header": True, "escape": '"', "enforceSchema": False},
    "json": {},
    "orc": {},
    "parquet": {},
}


class SpecViolation(ValueError):
    """Raised when a transformer or source does not match its spec."""


@dataclass(frozen=True)
class FeatureSetSpec:
    """A feature set definition. ``source``, ``keys`` and ``features`` map column names to Spark types.

    ``transformer`` references a :class:`pyspark.ml.Transformer` class as ``module:Class``, which is
    instantiated with ``parameters``. Importing the class executes its module, so only use trusted specs.

    A spec with a ``source_path`` can read its own source. String timestamps in that source must be in ISO
    format or match one of ``time_formats``.
    """

    name: str
    version: int
    transformer: str
    time_column: str
    source: Mapping[str, str]
    keys: Mapping[str, str]
    features: Mapping[str, str]
    id_column: str = "row_id"
    parameters: Mapping[str, object] = field(default_factory=dict)
    source_type: str = "parquet"
    source_path: str | None = None
    source_options: Mapping[str, object] = field(default_factory=dict)
    time_formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        if undeclared := [
            name
            for name in (self.id_column, self.time_column, *self.keys)
            if name not in self.source
        ]:
            raise SpecViolation(
                f"{self.name} uses {undeclared}, which are not among its source columns"
            )

    @classmethod
    def load(cls, name_or_path: str) -> "FeatureSetSpec":
        """Load a spec from a ``.toml`` or ``.json`` file, or a bundled spec by name."""
        path = Path(name_or_path)
        if not path.suffix:
            path = resources.files(__name__) / f"{name_or_path}.toml"
        parse = json.loads if path.name.endswith(".json") else tomllib.loads
        return cls(**parse(path.read_text(encoding="utf-8-sig")))

    @property
    def output(self) -> dict[str, str]:
        """The output schema, as an ordered mapping of column names to types."""
        id_col = self.id_column
        time_col = self.time_column
        return {
            id_col: self.source[id_col],
            **self.keys,
            time_col: self.source[time_col],
            **self.features,
        }

    def build_transformer(self) -> Transformer:
        transformer_cls = pkgutil.resolve_name(self.transformer)
        if not (
            isinstance(transformer_cls, type)
            and issubclass(transformer_cls, Transformer)
        ):
            raise SpecViolation(f"{self.transformer} is not a pyspark.ml.Transformer")
        transformer = transformer_cls(**self.parameters)
        if isinstance(transformer, KeyedTransformer):
            transformer.bind(list(self.keys), self.time_column, self.id_column)
        return transformer

    def open_source(self, spark: SparkSession) -> DataFrame:
        """Read the source at ``source_path``. Strings that cannot be cast to the declared type become null."""
        if self.source_type not in SOURCE_OPTIONS:
            raise SpecViolation(
                f"the source type {self.source_type!r} is none of {list(SOURCE_OPTIONS)}"
            )
        if not self.source_path:
            raise SpecViolation(f"{self.name} names no source_path")
        options = SOURCE_OPTIONS[self.source_type] | dict(self.source_options)
        df = spark.read.load(self.source_path, self.source_type, **options)
        cast_types = {
            name: self.source[name]
            for name, dtype in df.dtypes
            if dtype == "string" and name in self.source
        }
        cast_cols = {
            name: F.col(name).try_cast(dtype) for name, dtype in cast_types.items()
        }
        time_cols = {
            name: parse_time(F.col(name), self.time_formats)
            for name in cast_types
            if cast_types[name] == "timestamp_ntz"
        }
        return self.read(df.withColumns(cast_cols | time_cols))

    def read(self, source_df: DataFrame) -> DataFrame:
        """Conform ``source_df`` to the source schema and drop rows with a null timestamp."""
        return conform_to_schema(
            source_df, self.source, f"the source of {self.name}"
        ).dropna(subset=self.time_column)

    def checked(self, output_df: DataFrame) -> DataFrame:
        """Validate that column names and types exactly match the output schema, and select them in schema order."""
        output_schema = StructType.fromDDL(to_ddl(self.output))
        expected = {
            column.name: column.dataType.simpleString() for column in output_schema
        }
        if sorted(output_df.dtypes) != sorted(expected.items()):
            missing = expected.items() - set(output_df.dtypes)
            unexpected = set(output_df.dtypes) - expected.items()
            raise SpecViolation(
                f"{self.transformer} must return {sorted(missing)} and not {sorted(unexpected)}"
            )
        return output_df.select(*expected)

    def compute(self, source_df: DataFrame) -> DataFrame:
        return self.checked(self.build_transformer().transform(self.read(source_df)))
