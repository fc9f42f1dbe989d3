"""Writing one object per row, under a name the row chooses.

Spark's file writers pick their own file names, so a keyed object archive (one JSON document
per pin at ``events/event-<unique_id>.json``) is written through a Python data source whose
writer runs on the executors: every task writes the objects of its own rows, and a rewrite of the
same key replaces the object. The root can be a folder that all executors share, or a folder in
HDFS or an object store, reached through Arrow's file systems with the executors' own credentials.
"""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "postflow_objects"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a URI or plain path, and the path in it."""
    if uri.startswith(("s3a:", "s3n:")):
        uri = "s3" + uri[3:]
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def put_object(store: fs.FileSystem, path: str, body: str) -> None:
    """Write ``body`` as the object ``path``, replacing what was there."""
    local = isinstance(store, fs.LocalFileSystem)
    # On disk a half-written file could be read; object stores show an object only when it is complete.
    target = f"{path}.{os.getpid()}.partial" if local else path
    with store.open_output_stream(target) as out:
        out.write(body.encode("utf-8"))
    if local:
        store.move(target, path)


class _Written(WriterCommitMessage):
    def __init__(self, count: int):
        self.count = count


class _ObjectWriter(DataSourceWriter):
    def __init__(self, options):
        self.root = options["path"]
        self.key = options.get("key", "object_key")
        self.body = options.get("body", "body")

    def write(self, rows):
        store, root = file_system(self.root)
        count, made = 0, set()
        for row in rows:
            path = f"{root.rstrip('/')}/{row[self.key]}"
            folder = path.rpartition("/")[0]
            if folder not in made:
                store.create_dir(folder, recursive=True)
                made.add(folder)
            put_object(store, path, row[self.body])
            count += 1
        return _Written(count)


class ObjectStore(DataSource):
    """``df.write.format("postflow_objects").option("path", root).save()``."""

    @classmethod
    def name(cls):
        return FORMAT

    def writer(self, schema, overwrite):
        return _ObjectWriter(self.options)


def write_objects(objects: DataFrame, root: str, key: str = "object_key", body: str = "body") -> None:
    """Write each row's ``body`` to ``root/<key>``; keys are relative paths."""
    objects.sparkSession.dataSource.register(ObjectStore)
    objects.select(key, body).write.format(FORMAT).mode("append").option("path", root).option("key", key).option(
        "body", body
    ).save()
