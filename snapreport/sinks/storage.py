"""File-system operations on committed output, through Hadoop's FileSystem API.

Spark writes a folder of part files; the export publishes one named file. These
helpers move committed parts into place with metadata operations only (no bytes pass
through the Spark driver) on any Hadoop-supported store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def is_visible(name: str) -> bool:
    """Hadoop and Spark treat names starting with ``_`` or ``.`` as hidden."""
    return not (name.startswith("_") or name.startswith("."))


class Storage:
    """Thin access to the Hadoop file system of a session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self._conf)
        # The local file system keeps a hidden checksum file beside each data file;
        # moves go through the raw file system so no checksum file follows the export.
        raw = getattr(fs, "getRawFileSystem", None)
        if fs.getScheme() == "file" and raw is not None:
            fs = raw()
        return fs, p

    def qualify(self, path: str) -> str:
        fs, p = self._path(path)
        return fs.makeQualified(p).toString()

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def size(self, path: str) -> int:
        fs, p = self._path(path)
        return int(fs.getFileStatus(p).getLen())

    def list_files(self, folder: str, visible_only: bool = True) -> list[tuple[str, int]]:
        """``(name, size)`` of the plain files directly in ``folder``, sorted by name."""
        fs, p = self._path(folder)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isFile() and (is_visible(name) or not visible_only):
                out.append((name, int(st.getLen())))
        return sorted(out)

    def list_folders(self, folder: str) -> list[str]:
        """Names of the folders directly in ``folder``, sorted."""
        fs, p = self._path(folder)
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def glob_files(self, pattern: str) -> list[str]:
        """Qualified paths of the files matching a glob pattern, sorted."""
        fs, p = self._path(pattern)
        found = fs.globStatus(p) or []
        return sorted(st.getPath().toString() for st in found if st.isFile())

    def glob_dirs(self, pattern: str) -> list[str]:
        """Qualified paths of the folders matching a glob pattern, sorted."""
        fs, p = self._path(pattern)
        found = fs.globStatus(p) or []
        return sorted(st.getPath().toString() for st in found if st.isDirectory())

    def replace(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``, replacing a file already at ``dst``.

        The move is a rename within one file system, so readers see either the old
        file or the new one, never a partial file.
        """
        fs, s = self._path(src)
        _, d = self._path(dst)
        fs.mkdirs(d.getParent())
        if fs.getUri().getScheme() == "file":  # a local rename replaces the file
            if not fs.rename(s, d):
                raise OSError(f"could not move {src} to {dst}")
            return
        hadoop = self._jvm.org.apache.hadoop.fs
        # "$" names a nested class, which Python cannot write as an attribute.
        rename = getattr(hadoop, "Options$Rename")
        how = self._gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(s.toUri(), self._conf).rename(s, d, how)

    def set_modified(self, path: str, millis: int) -> None:
        """Set a file's modification time (file streams pick up new files in that order)."""
        fs, p = self._path(path)
        fs.setTimes(p, int(millis), -1)

    @contextmanager
    def staging(self, folder: str) -> Iterator[str]:
        """A new hidden folder in ``folder``, so that moving a file out of it is a rename.

        It is removed at the end, also when the work inside failed.
        """
        path = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
        self.mkdirs(folder)
        try:
            yield path
        finally:
            self.delete_tree(path)

    def delete_tree(self, path: str) -> None:
        """Remove a folder this process created (staging output)."""
        fs, p = self._path(path)
        fs.delete(p, True)
