"""Access to small metadata files through the session's Hadoop file systems."""

from urllib.parse import quote, urlencode, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession

_VISIBLE_FILE_GLOB = "[!._]*"
_S3_OPTIONS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


class FileSystem:
    """Hadoop FileSystem wrapper for any path Spark can read, using Spark's credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, with the scheme and host Spark would use."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def arrow_uri(self, path: str) -> str:
        """Convert a path to a URI that tasks can pass to `pyarrow.fs.FileSystem.from_uri`.

        S3 URIs include the session's endpoint and region; credentials come from the executor.
        """
        qualified = self.qualify(path)
        scheme, host = urlsplit(qualified)[:2]
        encoded_path = quote(
            qualified.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
        )
        if scheme != "s3a":
            return f"{scheme}://{host}{encoded_path}"
        options = {
            name: value
            for name, key in _S3_OPTIONS.items()
            if (value := self._conf.get(key))
        }
        return f"s3://{host}{encoded_path}?{urlencode(options)}".removesuffix("?")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def _glob(self, pattern: str):
        fs, hadoop_path = self._resolve(pattern)
        return fs.globStatus(hadoop_path) or []

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return sorted glob matches relative to `directory`, or an empty list if it is missing."""
        depth = pattern.count("/") + 1
        paths = [
            match.getPath().toString() for match in self._glob(f"{directory}/{pattern}")
        ]
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def count(self, directory: str, pattern: str = _VISIBLE_FILE_GLOB) -> int:
        """Count the directory entries matching a glob (by default, all non-hidden entries)."""
        return len(self._glob(f"{directory}/{pattern}"))

    def last(self, directory: str) -> str | None:
        """Return the path of the last non-hidden entry in sort order, if any."""
        matches = self._glob(f"{directory}/{_VISIBLE_FILE_GLOB}")
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file using `create_bytes`."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raise `FileExistsError` if it already exists."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._hadoop_path(hadoop_path.getParent(), f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was created by another writer")

    def move(self, path: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        (fs, source), destination = self._resolve(path), self._hadoop_path(target)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(f"{path} could not be moved to {target}")

    def remove_on_exit(self, path: str) -> None:
        """Mark a directory created by this application for deletion on exit."""
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
