"""A document store kept in files, for trials and for clusters without a database.

It is a Spark data source that takes the connection options of a document-store connector: ``connection.uri``, ``database`` and
``collection``, and besides them ``root``, the shared folder that stands for all servers. Documents with the same ``_id`` replace each
other. Tasks stage what they write; the driver publishes it in one step when all have succeeded, so a
failed write leaves the collection as it was, and a repeated task adds nothing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "document_files"
#: Documents are kept apart by their ids, so a reader holds one part of a collection at a time.
PARTS = 16


def collection_folder(options: dict[str, str]) -> str:
    """The folder of a collection. Its name is a digest of the server's address without the login, the database and the collection."""
    address = urlsplit(options["connection.uri"])
    target = json.dumps([address.netloc.rpartition("@")[2], address.path, options["database"], options["collection"]])
    return f"{options['root'].rstrip('/')}/{hashlib.sha256(target.encode()).hexdigest()[:24]}"


def publish(system: fs.FileSystem, path: str, data: bytes) -> None:
    """Write a file that is seen only once it is whole."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(draft) as out:
        out.write(data)
    system.move(draft, path)


@dataclass
class Staged(WriterCommitMessage):
    """The files that a task has staged, with the part that each belongs to."""

    files: list[tuple[int, str]]


class FileStoreWriter(DataSourceWriter):
    def __init__(self, folder: str, columns: list[str]) -> None:
        self.folder, self.columns = folder, columns

    def write(self, iterator: Iterator) -> Staged:
        system, folder = fs.FileSystem.from_uri(self.folder)
        lines: dict[int, list[str]] = {}
        for row in iterator:
            document = dict(zip(self.columns, row, strict=True))
            lines.setdefault(zlib.crc32(document["_id"].encode()) % PARTS, []).append(json.dumps(document, default=str))
        system.create_dir(f"{folder}/documents", recursive=True)
        files = [(part, f"documents/{uuid.uuid4().hex}.json") for part in sorted(lines)]
        for part, name in files:
            with system.open_output_stream(f"{folder}/{name}") as out:
                out.write("\n".join(lines[part]).encode())
        return Staged(files)

    def commit(self, messages: list[Staged | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.folder)
        system.create_dir(f"{folder}/commits", recursive=True)
        number = len(system.get_file_info(fs.FileSelector(f"{folder}/commits")))
        files = [file for message in messages if message for file in message.files]
        publish(system, f"{folder}/commits/{number:09d}-{uuid.uuid4().hex}.json", json.dumps(files).encode())

    def abort(self, messages: list[Staged | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            for _, name in message.files if message else ():
                system.delete_file(f"{folder}/{name}")


class FileStoreReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]) -> None:
        self.folder, self.columns = folder, columns

    def partitions(self) -> list[InputPartition]:
        """For each part its files, oldest first."""
        system, folder = fs.FileSystem.from_uri(self.folder)
        commits = system.get_file_info(fs.FileSelector(f"{folder}/commits", allow_not_found=True))
        parts: dict[int, list[str]] = {}
        for path in sorted(c.path for c in commits if c.path.endswith(".json")):
            with system.open_input_stream(path) as file:
                for part, name in json.loads(file.read()):
                    parts.setdefault(part, []).append(name)
        return [InputPartition(names) for names in parts.values()] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, folder = fs.FileSystem.from_uri(self.folder)
        latest = {}
        for name in partition.value:
            with system.open_input_stream(f"{folder}/{name}") as file:
                for line in file.read().decode().split("\n"):
                    document = json.loads(line)
                    latest[document["_id"]] = line
        yield from latest.items()


class FileStore(DataSource):
    """``_id`` and ``document`` (JSON text) when read; any columns with a text ``_id`` when written."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "_id string, document string"

    def reader(self, schema: StructType) -> FileStoreReader:
        return FileStoreReader(collection_folder(self.options), schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> FileStoreWriter:
        return FileStoreWriter(collection_folder(self.options), schema.names)
