"""Versions of stored tables, so that readers never meet a table half written.

A table is a folder of parts, each written once and never changed.  A version is a small file that names the parts which
make up the table; it comes into being by a rename that fails if the number is taken.  A reader opens the latest version
and keeps its parts; of two writers that start from the same version, the second fails and has changed nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class TableChanged(Exception):
    """Another writer has changed the table since this one read it."""


@dataclass(frozen=True)
class Version:
    """Parts by id (folder names), and what writers note for later runs.  Number 0 is a table that was never written."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableFolder:
    """The versions and parts of one table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _files(self, folder: str) -> list:
        at = self._hadoop.Path(f"{self.path}/{folder}" if folder else self.path)
        fs = at.getFileSystem(self._conf)
        return [status.getPath() for status in fs.listStatus(at)] if fs.exists(at) else []

    def current(self) -> Version:
        """The latest version."""
        found = {int(path.getName()): path for path in self._files("_versions") if path.getName().isdigit()}
        if not found:
            return Version()
        latest = found[max(found)]
        stream = latest.getFileSystem(self._conf).open(latest)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(max(found), **json.loads(text))

    def write(self, rows: DataFrame, part: str = "part", form: str = "parquet", **options: str) -> str:
        """Write a new part, which no version names yet; returns its folder name."""
        folder = f"{part}-{uuid.uuid4().hex}"
        rows.write.format(form).options(**options).mode("errorifexists").save(f"{self.path}/{folder}")
        return folder

    def commit(self, base: Version, parts: dict[str, str], notes: dict | None = None) -> Version:
        """Make ``parts`` the table, provided that ``base`` is still its latest version.  Notes are kept unless given anew."""
        new = Version(base.number + 1, parts, base.notes | (notes or {}))
        target = self._hadoop.Path(f"{self.path}/_versions/{new.number:012d}")
        draft = self._hadoop.Path(f"{self.path}/_versions/_{uuid.uuid4().hex}")
        stream = draft.getFileSystem(self._conf).create(draft, False)
        stream.write(json.dumps({"parts": new.parts, "notes": new.notes}).encode())
        stream.close()
        context = self._hadoop.FileContext.getFileContext(target.getFileSystem(self._conf).getUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(draft, target, options)
        except Exception as error:
            if "FileAlreadyExists" in str(error):
                raise TableChanged(f"{self.path} has a version {new.number} by another writer") from None
            raise
        return new

    def paths(self, version: Version) -> list[str]:
        return [f"{self.path}/{folder}" for folder in version.parts.values()]

    def unused(self) -> list[str]:
        """Folders of parts that the latest version no longer names.  Whoever runs the warehouse may delete them once no job
        reads an older version; the library never does."""
        named = set(self.current().parts.values())
        return sorted(path.toString() for path in self._files("") if path.getName() not in named and not path.getName().startswith(("_", ".")))
