"""Save and load fitted state without pickle.

State is a tree of this package's dataclasses. Small values are serialized to one human-readable JSON
file. DataFrames are written as Parquet and Spark ML models use their own writers, so neither is
collected to the driver. Shared objects, such as a step used by two recipes, are saved and loaded once.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabsmith.cluster import map_concurrently
from tabsmith.errors import SchemaMismatchError
from tabsmith.sources import files
from tabsmith.sources.versions import VersionStore

_TYPE_TAG = "__saved_as__"
_NUMBER_TAG = "__number__"


def save_state(spark: SparkSession, state: Any, root: str) -> None:
    """Save ``state`` as the latest version under ``root``, to be read by :func:`load_state`."""
    parts: dict[int, DataFrame | Model] = {}
    ref_ids: dict[int, int] = {}

    def encode(value: Any) -> Any:
        if isinstance(value, (DataFrame, Model)):
            parts.setdefault(id(value), value)
            return {_TYPE_TAG: "part", "number": list(parts).index(id(value))}
        if isinstance(value, np.ndarray):
            return {_TYPE_TAG: "array", "values": value.tolist()}
        if id(value) in ref_ids:
            return {_TYPE_TAG: "repeat", _NUMBER_TAG: ref_ids[id(value)]}
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {
            _TYPE_TAG: _class_name(value),
            _NUMBER_TAG: ref_ids.setdefault(id(value), len(ref_ids)),
            **fields,
        }

    state_json = json.dumps(state, default=encode, indent=1)
    with VersionStore(spark, root).publish() as version_dir:
        if parts:
            indexed_parts = enumerate(parts.values())
            manifest = map_concurrently(
                lambda part: _write_part(part[1], f"{version_dir}/part-{part[0]}"),
                indexed_parts,
            )
            files.create_text_atomically(
                spark, f"{version_dir}/parts.json", json.dumps(manifest)
            )
        files.create_text_atomically(spark, f"{version_dir}/state.json", state_json)


def load_state(spark: SparkSession, root: str) -> Any:
    """Load the latest state saved under ``root``."""
    version_dir = VersionStore(spark, root).latest()
    parts, objects_by_ref = [], {}
    if files.exists(spark, f"{version_dir}/parts.json"):
        indexed_entries = enumerate(
            json.loads(files.read_text(spark, f"{version_dir}/parts.json"))
        )
        parts = map_concurrently(
            lambda entry: _read_part(spark, entry[1], f"{version_dir}/part-{entry[0]}"),
            indexed_entries,
        )

    def decode(fields: dict[str, Any]) -> Any:
        type_tag = fields.pop(_TYPE_TAG, None)
        if type_tag is None:
            return fields
        if type_tag == "part":
            return parts[fields["number"]]
        if type_tag == "array":
            return np.array(fields["values"])
        ref_id = fields.pop(_NUMBER_TAG)
        if type_tag != "repeat":
            saved_class = _find_class(type_tag, "tabsmith.")
            if not dataclasses.is_dataclass(saved_class):
                raise SchemaMismatchError(f"{type_tag} is no saved state")
            objects_by_ref[ref_id] = saved_class(**fields)
        return objects_by_ref[ref_id]

    return json.loads(
        files.read_text(spark, f"{version_dir}/state.json"), object_hook=decode
    )


def _write_part(part: DataFrame | Model, path: str) -> dict[str, Any]:
    if isinstance(part, DataFrame):
        part.write.parquet(path)
        return {"schema": part.schema.jsonValue()}
    part.save(path)
    return {"model": _class_name(part)}


def _read_part(
    spark: SparkSession, entry: dict[str, Any], path: str
) -> DataFrame | Model:
    if "schema" in entry:
        return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(path)
    return _find_class(entry["model"], "pyspark.ml.").load(path)


def _class_name(value: Any) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _find_class(qualified_name: str, allowed_prefix: str) -> type:
    if not qualified_name.startswith(allowed_prefix):
        raise SchemaMismatchError(
            f"saved state names the foreign class {qualified_name}"
        )
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)
