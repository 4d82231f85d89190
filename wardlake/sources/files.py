"""Directory listing and control file I/O on any file system available to the session.

Table data is handled by Spark's readers and writers, never by this module.
"""

import os
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


def parent(path: str) -> str:
    """Return the parent directory, or '' for a top-level path."""
    return path.rstrip("/").rpartition("/")[0]


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file or directory because of its name."""
    return base_name(path).startswith((".", "_"))


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystems:
    """Wrapper around the Hadoop FileSystem API, using a session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._java_io = spark._jvm.java.io
        self._hadoop = spark._jvm.org.apache.hadoop
        self._scala = spark._jvm.scala
        self._path = self._hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def holds(self, folder: str, pattern: str) -> bool:
        """Return whether any direct child of `folder` matches a glob pattern."""
        fs, hadoop_path = self._locate(join(literal(folder), pattern))
        return bool(fs.globStatus(hadoop_path))

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a directory's recursive file count and total size in bytes."""
        fs, hadoop_path = self._locate(folder)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def children(self, folder: str) -> list[str]:
        """Return the sorted paths of a directory's direct children, excluding hidden ones."""
        fs, hadoop_path = self._locate(folder)
        jvm_paths = self._hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        # Concatenate in the JVM so that a large listing takes one Py4J call, not two per entry.
        paths = (
            self._scala.Predef.genericWrapArray(jvm_paths).mkString("\0").split("\0")
        )
        return sorted(path for path in paths if path and not is_hidden(path))

    def move_children(self, folder: str, target: str) -> None:
        """Move the non-hidden children of `folder` into `target`, creating it if needed."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path)
        for child in self.children(folder):
            if not fs.rename(
                self._path(child), self._path(join(target, base_name(child)))
            ):
                raise OSError(f"{child} couldn't be moved into {target}")

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is empty."""
        fs, hadoop_path = self._locate(path)
        stream_reader = self._java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
        with closing(self._java_io.BufferedReader(stream_reader)) as reader:
            return reader.readLine()

    def write_line(self, path: str, line: str) -> None:
        """Create or overwrite a file with a single line of text."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(f"{line}\n".encode())

    def claim(self, path: str, line: str) -> bool:
        """Atomically create a single-line text file. Return False if `path` already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            return False
        temp_path = join(parent(path), f".draft-{uuid.uuid4().hex}")
        self.write_line(temp_path, line)
        if fs.getUri().getScheme() != "file":
            return fs.rename(self._path(temp_path), hadoop_path)
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
        src, dst = (
            fs.pathToFile(p).getPath() for p in (self._path(temp_path), hadoop_path)
        )
        try:
            os.link(src, dst)
        except FileExistsError:
            return False
        finally:
            self.remove_own(temp_path)
        return True

    def remove_own(self, path: str) -> None:
        """Recursively delete `path`. Use only on randomly named paths that the caller created."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
