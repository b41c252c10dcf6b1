"""A result store of named collections, backed by any Spark data source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dockpulse.sources.scratch import ScratchFolder

# Primary key field used by document stores.
DOCUMENT_ID = "_id"


@dataclass(frozen=True)
class Store:
    """Reads and writes result collections. The caller supplies all addresses and credentials.

    If ``location`` is set, each collection is a subfolder of ``format`` files. Otherwise,
    ``format`` names a connector, which receives the collection name via ``collection_option``.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    collection_option: str = "collection"

    def read(
        self,
        spark: SparkSession,
        collection: str,
        schema: StructType | None = None,
        *,
        keep_id: bool = False,
    ) -> DataFrame:
        """Read a collection, dropping the document ID column unless ``keep_id`` is set."""
        df = spark.read.load(
            format=self.format, schema=schema, **self._address(collection)
        )
        return df if keep_id else df.drop(DOCUMENT_ID)

    def read_stream(
        self, spark: SparkSession, collection: str, schema: StructType
    ) -> DataFrame:
        """Read a collection's documents as a stream, in write order."""
        return spark.readStream.load(
            format=self.format, schema=schema, **self._address(collection)
        )

    def append(self, df: DataFrame, collection: str) -> DataFrame:
        """Append ``df`` to a collection and return the stored collection."""
        return self._write(df, collection, "append")

    def overwrite(self, df: DataFrame, collection: str) -> DataFrame:
        """Overwrite a collection with ``df`` and return the stored collection."""
        return self._write(df, collection, "overwrite")

    def stream_writer(
        self, df: DataFrame, collection: str, key_columns: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return an append-mode writer that is idempotent when a micro-batch is replayed.

        File sinks rely on Spark's manifest of committed batches. For connectors, ``key_columns``
        form the document ID, so a replayed document replaces the existing one.
        """
        if self.location is None and key_columns:
            df = df.withColumn(
                DOCUMENT_ID, to_json(struct(*key_columns), {"timeZone": "UTC"})
            )
        writer = df.writeStream.outputMode("append").format(self.format)
        return writer.options(**self._address(collection))

    def _write(self, df: DataFrame, collection: str, mode: str) -> DataFrame:
        df.write.save(format=self.format, mode=mode, **self._address(collection))
        return self.read(df.sparkSession, collection, df.schema)

    def _address(self, collection: str) -> dict[str, str]:
        if self.location is None:
            return {**self.options, self.collection_option: collection}
        return {**self.options, "path": f"{self.location}/{collection}"}


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty Parquet store on shared storage, deleted when the application ends."""
    return Store(ScratchFolder(spark).path)
