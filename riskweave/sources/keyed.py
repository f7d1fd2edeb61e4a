"""Merge-on-read upserts into Parquet tables for incremental jobs.

A commit writes only the changed rows as a new part, so its cost scales with the change rather than
the table. Reads union the parts and drop rows superseded by a later part. Once enough parts
accumulate, the small ones are compacted into one.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.execution import can_broadcast, union_all
from riskweave.operators.prefilter import bloom_anti_join, bloom_semi_join
from riskweave.sources import files
from riskweave.sources.releases import find_current_release, publish, release_folder

MAX_PARTS = 8

# (release number, part name within that release)
Part = tuple[int, str]


class KeyedTables:
    """Tables committed together at one ``location``. ``keys`` maps each to its non-null key."""

    def __init__(
        self, spark: SparkSession, location: str, keys: Mapping[str, str] | None = None
    ):
        self._spark, self.location = spark, location
        self._release = find_current_release(spark, location)
        self._keys = dict(keys or self._note("keys"))

    @property
    def progress(self) -> dict:
        """Metadata from the last commit identifying the input processed so far."""
        return self._note("progress")

    def has(self, table: str) -> bool:
        return table in self._note("parts")

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of ``table``."""
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table!r} has been stored at {self.location}."
            )
        latest_df = self._latest_rows(table, self._note("parts")[table])
        return latest_df.where("action != 'delete'").drop("action")

    @contextmanager
    def commit(self, progress: dict) -> Iterator[None]:
        """Atomically commit the block's upserts with ``progress``, or roll back on failure."""
        previous = self._release
        try:
            with publish(self._spark, self.location, after=previous) as release:
                parts_by_table = dict(self._note("parts"))
                release.notes.update(
                    keys=self._keys, parts=parts_by_table, progress=progress
                )
                release.schemas.update(previous.schemas if previous else {})
                self._release = release
                yield
                release.builds_on.extend(
                    {number for parts in parts_by_table.values() for number, _ in parts}
                )
        except BaseException:
            self._release = previous
            raise

    def upsert(self, table: str, changes_df: DataFrame) -> DataFrame:
        """Apply ``changes_df``, with one row per changed key, and return the persisted changes.

        Must be called within a commit. Each row's ``action`` is ``update``, ``delete`` or
        ``insert``; use ``insert`` only for keys known to be new.
        """
        release = self._release
        parts = self._note("parts").get(table, [])
        if len(parts) >= MAX_PARTS:
            parts = self._compact(table, parts)
        stored_df = release.write(table, changes_df)
        release.notes["parts"][table] = [*parts, (release.number, table)]
        return stored_df

    def _compact(self, table: str, parts: Sequence[Part]) -> list[Part]:
        """Compact parts into one, skipping leading parts much larger than all later ones combined."""
        sizes = [files.size_in_bytes(self._spark, self._path(part)) for part in parts]
        start = 0
        while start < len(parts) - 2 and sizes[start] > 2 * sum(sizes[start + 1 :]):
            start += 1
        compacted_df = self._latest_rows(table, parts[start:])
        name = f"{table}-compacted"
        self._release.write(
            name, compacted_df if start else compacted_df.where("action != 'delete'")
        )
        return [*parts[:start], (self._release.number, name)]

    def _latest_rows(self, table: str, parts: Sequence[Part]) -> DataFrame:
        """Return the rows not superseded by a later part, without shuffling unchanged rows."""
        key = self._keys[table]
        reader = self._spark.read.schema(
            StructType.fromJson(self._release.schemas[table])
        )
        df = union_all(
            reader.parquet(self._path(part)).selectExpr("*", f"{index} AS _part")
            for index, part in enumerate(parts)
        )
        changes_df = df.where("_part > 0 AND action != 'insert'")
        change_count = changes_df.count() if len(parts) > 1 else 0
        changed_keys_df = changes_df.selectExpr(
            f"{key} AS _key", "_part AS _later_part"
        )
        is_superseded = F.expr(f"{key} = _key AND _part < _later_part")
        if not can_broadcast(change_count):
            latest_df = bloom_semi_join(df, changes_df, key).join(
                changed_keys_df, is_superseded, "anti"
            )
            df = bloom_anti_join(df, changes_df, key).unionByName(latest_df)
        elif change_count:
            df = df.join(F.broadcast(changed_keys_df), is_superseded, "anti")
        return df.drop("_part")

    def _note(self, name: str) -> dict:
        return self._release.notes.get(name, {}) if self._release else {}

    def _path(self, part: Part) -> str:
        number, name = part
        return f"{release_folder(self.location, number)}/{name}"
