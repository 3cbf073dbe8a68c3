"""Stored tables in a catalog database, replaced atomically.

A stored table has a few version tables beside it.  A replacement fills the one
with the oldest rows and then points the stored table at it.  Readers see the
old rows or the new ones, never a half-written table, so a stopped run leaves
every table consistent and a rerun simply replaces it again.  A table may be
rebuilt from its own rows (merges), since the new version never overwrites the
rows being read.  Versions are reused, so the store does not grow by refreshes,
and the rows before the current ones can be brought back.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Properties of a version table: the state of the store that it belongs to, and when it took effect.
STATE = "supplymart.state"
SINCE = "supplymart.since"


@dataclass(frozen=True)
class WrittenRows:
    """The next rows of a table, written but not yet seen by readers."""

    name: str
    version: int


class NoEarlierStateError(RuntimeError):
    """The store holds no state that all tables can go back to; nothing was changed."""


class SchemaDriftError(ValueError):
    """A load carries columns the stored table does not define."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A catalog database holding the stored tables of a load.

    ``location`` is the database folder, normally under the cluster's shared
    folder.  Table names are case-insensitive (stored in lower case).  Each
    table keeps ``earlier_versions`` of its rows besides the current ones.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None, fmt: str = "parquet", earlier_versions: int = 1
    ):
        self.spark = spark
        self.database = database.lower()
        self.fmt = fmt
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}{clause}")
        self.location = location or self._database_location()
        self.n_versions = 1 + max(1, earlier_versions)
        self.begin_state()

    def _database_location(self) -> str:
        row = self.spark.sql(f"DESCRIBE DATABASE {_quote(self.database)}").where(
            F.lower("info_name") == "location"
        ).first()
        return row["info_value"].rstrip("/")

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name.lower())}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name.lower()}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def has_rows(self, name: str) -> bool:
        return self.exists(name) and not self.read(name).isEmpty()

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database) if not re.search(r"__v\d+$", t.name)]

    # -- writes -----------------------------------------------------------

    def begin_state(self) -> None:
        """Starts a new state of the store: what is written from now on belongs together."""
        self.state = uuid.uuid4().hex

    def _version(self, name: str, number: int) -> str:
        return self.qualified(f"{name}__v{number}")

    def _version_path(self, name: str, number: int) -> str:
        return f"{self.location}/{name.lower()}/v{number}"

    def _current(self, name: str) -> int | None:
        """The version that readers see."""
        if not self.exists(name):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return int(described.where("col_name = 'Location'").first()["data_type"].rstrip("/").rsplit("/v", 1)[-1])

    def _mark(self, name: str, number: int, state: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._version(name, number)} SET TBLPROPERTIES ('{STATE}' = '{state}', '{SINCE}' = '{time.time_ns()}')")

    def _states(self, name: str) -> dict[int, tuple[int, str]]:
        """When each version took effect and its state; versions without rows to go back to are left out."""
        found = {}
        for number in range(self.n_versions):
            if self.spark.catalog.tableExists(f"{self.database}.{name.lower()}__v{number}"):
                marks = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._version(name, number)}").collect()}
                if marks.get(STATE):
                    found[number] = int(marks[SINCE]), marks[STATE]
        return found

    def _fill_version(self, name: str, df: DataFrame) -> int:
        """Writes rows into the version whose rows are missed least."""
        current, states = self._current(name), self._states(name)
        number = min((n for n in range(self.n_versions) if n != current), key=lambda n: states.get(n, (0, ""))[0])
        version = self._version(name, number)
        if current is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {version}")
        self._create(version, df.schema, self._version_path(name, number))
        self._mark(name, number, "")
        df.write.insertInto(version, overwrite=True)
        return number

    def _create(self, table: str, schema: T.StructType, path: str) -> None:
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {self.fmt} LOCATION '{path}'")

    def create_table_if_absent(self, name: str, df: DataFrame) -> bool:
        """Creates an empty table from the frame's types; an existing one is left alone.

        Returns whether a table was created.
        """
        if self.exists(name):
            return False
        self.publish_rows(self.write_rows(name, df.limit(0)))
        return True

    def aligned_to(self, name: str, df: DataFrame) -> DataFrame:
        """The frame's columns matched by name to the stored definition.

        Columns the table lacks raise :class:`SchemaDriftError` before anything
        is written; columns the frame lacks become NULL; types are cast to the
        stored ones.
        """
        target = self.read(name).schema
        known = {f.name.lower() for f in target.fields}
        unknown = [c for c in df.columns if c.lower() not in known]
        if unknown:
            raise SchemaDriftError(f"{self.qualified(name)} has no column(s) {unknown}; nothing was replaced")
        by_lower = {c.lower(): c for c in df.columns}
        return df.select(
            *[
                (F.col(by_lower[f.name.lower()]) if f.name.lower() in by_lower else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in target.fields
            ]
        )

    def replace_rows(self, name: str, df: DataFrame) -> None:
        """Replaces all rows; keeps an existing table definition, else creates it.

        Columns match by name.  The swap to the new rows is one catalog change.
        """
        self.publish_rows(self.write_rows(name, df))

    def write_rows(self, name: str, df: DataFrame) -> WrittenRows:
        """Writes a table's next rows beside the current ones, which readers still see."""
        return WrittenRows(name, self._fill_version(name, self.aligned_to(name, df) if self.exists(name) else df))

    def read_written(self, written: WrittenRows) -> DataFrame:
        return self.spark.table(self._version(written.name, written.version))

    def publish_rows(self, written: WrittenRows) -> None:
        """Makes written rows the table's content, in one catalog change."""
        self._point_to(written.name, written.version)
        self._mark(written.name, written.version, self.state)

    def _point_to(self, name: str, number: int) -> None:
        path = self._version_path(name, number)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        else:
            self._create(self.qualified(name), self.spark.table(self._version(name, number)).schema, path)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def forget_earlier_rows(self, name: str) -> None:
        """Empties all versions but the current one, whichever run wrote them."""
        current = self._current(name)
        for number in range(self.n_versions):
            if number != current and self.spark.catalog.tableExists(f"{self.database}.{name.lower()}__v{number}"):
                self._mark(name, number, "")
                self.read(name).limit(0).write.insertInto(self._version(name, number), overwrite=True)

    def restore_earlier_state(self, names: tuple[str, ...]) -> None:
        """Points all tables of ``names`` back to the rows they had before their latest state.

        Refused with :class:`NoEarlierStateError` unless the store still holds
        one earlier state for all of them.  If it stops halfway, running it
        again finishes the same restoration.
        """
        current = {name: self._current(name) for name in names}
        states = {name: self._states(name) for name in names}
        earlier = {}
        for name in names:
            older = {n: state for n, state in states[name].items() if n != current[name]}
            if older:
                number = max(older, key=older.get)
                earlier[name] = number, older[number][1]
        wanted = {state for _, state in earlier.values()}
        back_already = {n for n in names if n not in earlier and states[n].get(current[n], (0, ""))[1] in wanted}
        if len(wanted) != 1 or len(earlier) + len(back_already) < len(names):
            raise NoEarlierStateError(f"no earlier state holds all of {', '.join(names)}")
        for name, (number, _) in earlier.items():
            self._point_to(name, number)
            self._mark(name, current[name], "")  # the undone rows are the next to be overwritten

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Adds rows without rewriting stored ones (creates the table if missing)."""
        if not self.exists(name):
            self.replace_rows(name, df)
            return
        self.aligned_to(name, df).write.insertInto(self.qualified(name), overwrite=False)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        self._mark(name, self._current(name), self.state)

    def row_count(self, name: str) -> int:
        return self.read(name).count()
