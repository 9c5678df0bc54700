"""File operations that Spark's readers and writers lack, built on the Hadoop FileSystem API."""

import posixpath
import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        context = self._context = spark.sparkContext
        self._gateway = context._gateway
        self._hadoop = context._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )
        self._is_local = self._fs.getUri().getScheme() == "file"
        if self._is_local:
            # The default local file system writes a hidden checksum file next to every file.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def is_empty(self, folder: str) -> bool:
        return not self._fs.listStatusIterator(self._path(folder)).hasNext()

    def absolute(self, path: str) -> str:
        """Return the absolute path without its URI scheme or authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            item.getPath().getName() for item in self._fs.listStatus(self._path(folder))
        )

    def walk(self, folder: str) -> Iterator[str]:
        """Lazily yield the names of all files in a folder and its subfolders."""
        if self.exists(folder):
            statuses = self._fs.listFiles(self._path(folder), True)
            while statuses.hasNext():
                yield statuses.next().getPath().getName()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small metadata file as text."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._rename(source, target)

    def move_over(self, source: str, target: str) -> None:
        """Rename a file, atomically replacing ``target``."""
        if self._is_local:
            self._rename(source, target)
            return
        rename = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            self._path(source),
            self._path(target),
            self._array(rename, [rename.OVERWRITE]),
        )

    def can_relink(self, path: str) -> bool:
        """Return whether files can be concatenated by relinking their blocks, as in HDFS."""
        # The local file system also supports concat, but copies all the bytes on the driver.
        has_concat = self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )
        return has_concat and not self._is_local

    def can_join(self, path: str) -> bool:
        """Return whether ``extend`` can avoid streaming the data through the driver."""
        return self._is_local or self.can_relink(path)

    def extend(self, target: str, parts: Sequence[str], skipped_bytes: int = 0) -> None:
        """Append sibling part files to ``target``, omitting the first ``skipped_bytes`` of each.

        Uses block-level concat where possible. On a mounted file system, Spark tasks copy the parts
        to their offsets. Other stores only support sequential writes, so the data is streamed.
        """
        sizes = {
            part: size
            for part in parts
            if (size := self.size(part) - skipped_bytes) > 0
        }
        if not sizes:
            return
        if self.can_relink(target) and not skipped_bytes:
            sources = self._array(self._path, [self._path(part) for part in sizes])
            self._fs.concat(self._path(target), sources)
        elif self._is_local:
            offsets = accumulate(sizes.values(), initial=self.size(target))
            tasks = list(zip(map(self.absolute, sizes), offsets))
            copy_part = partial(
                _copy_part_at_offset, self.absolute(target), skipped_bytes
            )
            self._context.parallelize(tasks, len(tasks)).foreach(
                lambda part: copy_part(*part)
            )
        else:
            with closing(
                self._fs.create(self._path(f"{target}.whole"), False)
            ) as output:
                for part in [target, *sizes]:
                    with closing(self._fs.open(self._path(part))) as stream:
                        stream.seek(0 if part == target else skipped_bytes)
                        self._hadoop.io.IOUtils.copyBytes(
                            stream, output, COPY_BUFFER_BYTES
                        )
            self.move_over(f"{target}.whole", target)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging folder in ``parent`` and delete it on exit."""
        folder = posixpath.join(parent, f"_staging-{uuid4().hex}")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove(folder)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Only use this on folders the caller created."""
        self._fs.delete(self._path(folder), True)

    def _rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


def _copy_part_at_offset(
    target: str, skipped_bytes: int, part: str, offset: int
) -> None:
    """Copy a part file into ``target`` at ``offset``. Idempotent, so task retries are safe."""
    with open(part, "rb") as source, open(target, "r+b") as output:
        source.seek(skipped_bytes)
        output.seek(offset)
        shutil.copyfileobj(source, output, COPY_BUFFER_BYTES)
