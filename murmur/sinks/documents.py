"""Document-store options and window-document writers.

The store is addressed by a URI, or by a host with optional port and credentials, plus
a database and a collection. Options are checked before a query starts, and their
values -- passwords above all -- are never logged or put in an error message.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import formats

PLAIN_PORT = re.compile(r"[0-9]+")

# Problems, in the order they are checked.
NO_DATABASE = "no_database"
NO_COLLECTION = "no_collection"
NO_ADDRESS = "no_address"
NO_PASSWORD = "no_password"
BAD_PORT = "bad_port"


class StoreOptionsError(ValueError):
    """Invalid store options; the message names the problem, never a value."""


@dataclass(frozen=True)
class StoreOptions:
    database: str | None = None
    collection: str | None = None
    uri: str | None = None
    host: str | None = None
    port: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def problem(self) -> str | None:
        """The first failed check, or None when the options are usable."""
        if self.database is None:
            return NO_DATABASE
        if self.collection is None:
            return NO_COLLECTION
        if self.uri is None and self.host is None:
            return NO_ADDRESS
        if self.user is not None and self.password is None:
            return NO_PASSWORD
        if self.port is not None and not port_ok(self.port):
            return BAD_PORT
        return None

    def validate(self) -> StoreOptions:
        problem = self.problem()
        if problem:
            raise StoreOptionsError(f"store options rejected: {problem}")
        return self

    def __repr__(self) -> str:
        return "StoreOptions(<hidden>)"

    __str__ = __repr__


def port_ok(port: str) -> bool:
    return bool(PLAIN_PORT.fullmatch(port)) and 1 <= int(port) <= 65535


def as_documents(windows: DataFrame) -> DataFrame:
    """Window totals as store documents keyed by their bounds: ``window_start, window_end, document``."""
    doc = formats.window_document(
        F.col("window_start"), F.col("window_end"), F.col("positive"), F.col("neutral"), F.col("negative")
    )
    return windows.select("window_start", "window_end", doc.alias("document"))


def utc_text(ts):
    """A timestamp as UTC text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), formats.DOCUMENT_TIME_FORMAT)


def document_key(window_start, window_end):
    """The document identity: the window bounds as one UTC text key."""
    return F.concat(utc_text(window_start), F.lit("/"), utc_text(window_end))


def connection_uri(options: StoreOptions) -> str:
    """The store's address: the URI if one is given, else built from host, port and login."""
    if options.uri is not None:
        return options.uri
    login = f"{quote_plus(options.user)}:{quote_plus(options.password)}@" if options.user is not None else ""
    port = f":{options.port}" if options.port is not None else ""
    return f"mongodb://{login}{options.host}{port}/"


def document_folder(options: StoreOptions) -> str:
    """The folder a folder-backed store writes a collection to: ``<uri>/<database>/<collection>``.

    Only an absolute path or a file system's URI names a folder. Any other address needs a connector.
    """
    uri = options.uri or ""
    if not re.match(r"/|file:/|[a-z][a-z0-9]*://", uri) or uri.startswith("mongodb://"):
        raise StoreOptionsError("store options rejected: the address is no folder, and no connector is named")
    return f"{uri.rstrip('/')}/{options.database}/{options.collection}"


def connector_options(options: StoreOptions) -> dict[str, str]:
    """Writer options for a document-store connector that upserts on ``_id``."""
    return {
        "connection.uri": connection_uri(options),
        "database": options.database,
        "collection": options.collection,
        "operationType": "replace",
        "idFieldList": "_id",
        "upsertDocument": "true",
    }


class DeliveryError(RuntimeError):
    """A delivery failed; the message holds no store option."""


def without_secrets(message: str, options: StoreOptions) -> str:
    """``message`` with the store's URI, user and password blotted out."""
    secrets = {s for s in (options.uri, options.password, options.user) if s}
    for secret in sorted(secrets | {quote_plus(s) for s in secrets}, key=len, reverse=True):
        message = message.replace(secret, "***")
    return message


def deliver(windows: DataFrame, options: StoreOptions, connector: str, **settings: str) -> None:
    """Write one document for each row of ``windows`` (window_start, window_end and counters) to the store.

    Documents are keyed by their window bounds, so a delivery that is repeated replaces them. ``connector`` names the data source, and
    ``settings`` are further options that it takes. The store options are checked before anything is read.
    """
    options.validate()
    keyed = windows.withColumn("_id", document_key(F.col("window_start"), F.col("window_end")))
    failure = None
    try:
        keyed.write.format(connector).mode("append").options(**connector_options(options), **settings).save()
    except Exception as error:
        failure = without_secrets(str(error), options)
    if failure is not None:  # raised here, so that the connector's own error isn't attached
        raise DeliveryError(failure)


def batch_document_writer(options: StoreOptions, connector: str | None = None):
    """A ``foreachBatch`` function writing each micro-batch's window documents.

    ``foreachBatch`` may replay a batch after a failure, so every write is idempotent:
    with a ``connector`` (a DataFrame writer format such as a document-store connector)
    documents are upserted on ``_id``, the window bounds; without one, each batch goes to
    its own folder under the collection folder and a replay of the same batch id
    replaces that folder. Options are validated once, before the query starts.
    """
    options.validate()
    folder = document_folder(options) if connector is None else None

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("window_start", "window_end", "positive", "neutral", "negative")
        if connector is None:
            docs.write.mode("overwrite").options(**formats.DOCUMENT_JSON_OPTIONS).json(f"{folder}/batch={batch_id}")
            return
        deliver(docs, options, connector)

    return write
