"""Directory helpers for any Hadoop-compatible file system accessible to the session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._location = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, where ``*`` matches part of a name."""
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matched_paths = hadoop_fs.FileUtil.stat2Paths(
            self._files.globStatus(hadoop_fs.Path(f"{escaped_path}/{pattern}"))
        )
        # Fetch all paths from the JVM as one string; fetching each name would take thousands of Py4J calls.
        paths_str = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(
            matched_paths
        )
        return sorted(
            re.findall(
                "/(" + re.escape(pattern).replace(r"\*", "[^/]*?") + ")(?:,|}$)",
                paths_str,
            )
        )


class TempFolder(Folder):
    """A directory created with a unique random name. An instance only ever deletes the directory it created."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
