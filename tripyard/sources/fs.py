"""Small file-system operations through Hadoop's FileSystem, so local paths,
HDFS and object stores behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing it if present."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _normal(uri: str) -> str:
    """One spelling per location: ``file:///x`` and ``file:/x`` compare equal."""
    uri = uri.rstrip("/")
    return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri


def is_under(spark: SparkSession, child: str, parent: str) -> bool:
    c, p = qualify(spark, child), qualify(spark, parent)
    return c == p or c.startswith(p + "/")


def any_under(spark: SparkSession, uris: list[str], parent: str) -> str | None:
    """The first of ``uris`` (fully qualified, as Spark lists input files) lying under
    ``parent``, or None.  The parent is qualified once; the rest is string work,
    so a listing of many files costs no file-system calls."""
    p = _normal(qualify(spark, parent))
    for u in uris:
        n = _normal(u)
        if n == p or n.startswith(p + "/"):
            return u
    return None
