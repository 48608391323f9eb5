"""Small file-system helpers through the Hadoop FileSystem of the session (works for any URI)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def full_path(spark: SparkSession, path: str) -> str:
    """The absolute path without its scheme and host, encoded as in a URI."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (name, size, modification time), to detect changed input."""
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        digest.update(path.encode())
        if not fs.exists(p):
            digest.update(b"<missing>")
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:20]
