"""Versioned job outputs that are published atomically.

Each run writes its tables to a *release*, a new numbered directory under the output location, and
commits by writing a manifest. Readers use the highest-numbered release with a manifest, so a rerun
replaces all outputs at once and an interrupted run replaces none. Nothing is overwritten or
deleted; ``list_superseded_folders`` lists what a retention policy may remove. Each location
supports only one writer at a time.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.execution import run_in_parallel, resolve_output_path
from riskweave.sources import files

log = logging.getLogger(__name__)

_RELEASE_PREFIX = "release-"
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Release:
    """One run's tables, metadata (``notes``) and dependencies on earlier releases (``builds_on``)."""

    spark: SparkSession
    location: str
    number: int
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    builds_on: list[int] = field(default_factory=list)

    @property
    def folder(self) -> str:
        return release_folder(self.location, self.number)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the Parquet table ``name`` from this release."""
        if name not in self.schemas:
            raise FileNotFoundError(f"{self.folder} holds no table {name!r}.")
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.options(**options or {}).partitionBy(*partition_by).parquet(
            self.path(name)
        )
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.write, *item) for item in tables.items())
        )


def release_folder(location: str, number: int) -> str:
    """Return the directory path for the given release number."""
    return f"{location.rstrip('/')}/{_RELEASE_PREFIX}{number:08d}"


@contextmanager
def publish(
    spark: SparkSession, location: str | None, after: Release | None = None
) -> Iterator[Release]:
    """Open the next release at ``location`` and commit it if the block exits without error.

    Pass the current release as ``after``, if known, to avoid listing all releases.
    """
    location = resolve_output_path(spark, location)
    number = 1 + (after.number if after else max(_numbers(spark, location), default=0))
    while after and files.exists(spark, release_folder(location, number)):
        if files.exists(spark, f"{release_folder(location, number)}/{_MANIFEST_FILE}"):
            raise FileExistsError(f"Another job has published at {location} meanwhile.")
        number += 1
    release = Release(spark, location, number)
    yield release
    manifest = {
        "schemas": release.schemas,
        "notes": release.notes,
        "builds_on": release.builds_on,
    }
    files.create_text_atomically(
        spark, release.path(_MANIFEST_FILE), json.dumps(manifest)
    )
    log.info("Published %s", release.folder)


def find_current_release(spark: SparkSession, location: str) -> Release | None:
    """Return the latest committed release at ``location``, or ``None`` if there is none."""
    for number in reversed(_numbers(spark, location)):
        manifest_path = f"{release_folder(location, number)}/{_MANIFEST_FILE}"
        if files.exists(spark, manifest_path):
            return Release(
                spark,
                location,
                number,
                **json.loads(files.read_text(spark, manifest_path)),
            )
    return None


def get_current_release(spark: SparkSession, location: str) -> Release:
    """Return the latest committed release at ``location``, or raise ``FileNotFoundError``."""
    release = find_current_release(spark, location)
    if release is None:
        raise FileNotFoundError(f"No run has finished at {location}.")
    return release


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the current release directory, or ``location`` itself for unversioned tables."""
    release = find_current_release(spark, location)
    return release.folder if release else location


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List directories of superseded or aborted runs that the current release does not depend on."""
    release = get_current_release(spark, location)
    return [
        release_folder(location, number)
        for number in _numbers(spark, location)
        if number < release.number and number not in release.builds_on
    ]


def _numbers(spark: SparkSession, location: str) -> list[int]:
    names = files.matching_names(spark, f"{location}/{_RELEASE_PREFIX}{'[0-9]' * 8}")
    return [int(name.removeprefix(_RELEASE_PREFIX)) for name in names]
