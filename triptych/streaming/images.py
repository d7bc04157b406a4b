"""Incrementally embed incoming images into a vector store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from triptych.images.embedding import SAMPLE_COLUMNS, embed_files, vectors_by
from triptych.images.loading import file_name, load_listed_images
from triptych.images.models import FrozenModel
from triptych.session import clone_session, create_small_dataframe
from triptych.sources.keyed import KeyedTable
from triptych.sources.scratch import materialize, scratch_scope
from triptych.streaming.fixed import materialize_static_side
from triptych.streaming.pace import TriggerConfig

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_STORE_SCHEMA = "sample_id bigint, split string, label bigint, embedding array<float>"
# File names that Spark's file sources may skip as hidden.
_HIDDEN_NAME = r"^[_.]|\._COPYING_\z"


class ImageEmbeddings:
    """Maintains one embedding per labelled manifest entry whose file has arrived and can be decoded."""

    def __init__(self, spark: SparkSession, output: str, expire: bool = False) -> None:
        self._spark = spark
        self._output = output
        self._vectors = KeyedTable(
            spark, f"{output}/vectors", ["sample_id"], expire=expire
        )

    def start_packed(
        self,
        input_folder: str,
        manifest: DataFrame,
        model: FrozenModel,
        pace: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Stream Parquet files of ``(image, content)`` rows. The checkpoint tracks each file, not each image."""
        labelled_entries = _materialize_labelled_entries(manifest)
        writer = (
            pace.reader(self._spark)
            .schema("image string, content binary")
            .parquet(input_folder)
            .writeStream
        )
        return pace.start(
            writer.foreachBatch(partial(self._append, labelled_entries, model)),
            self._output,
        )

    def start(
        self,
        image_folder: str,
        manifest: DataFrame,
        model: FrozenModel,
        pace: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Stream individual image files from a folder. Files must be added atomically, for example by a rename.

        Spark skips files with hidden names, such as ``_DSC1.jpg``. Those in the manifest are looked up by name at
        startup and in every micro-batch.
        """
        labelled_entries = _materialize_labelled_entries(manifest)
        hidden_entries = materialize(
            labelled_entries.filter(col("image").rlike(_HIDDEN_NAME))
        )
        self._append_by_name(hidden_entries, image_folder, model)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._append_by_name(hidden_entries, image_folder, model)
            self._append(labelled_entries, model, batch_df, batch_id)

        # By default Spark starts one listing task per file, and one model-loading task per few dozen files.
        parallelism = self._spark.sparkContext.defaultParallelism
        source_session = clone_session(
            self._spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    parallelism
                )
            },
        )
        file_stream = (
            pace.reader(source_session)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
            .load(image_folder)
        )
        images = file_stream.select(
            file_name("_metadata.file_path").alias("image"), "content"
        ).coalesce(parallelism)
        return pace.start(images.writeStream.foreachBatch(process_batch), self._output)

    def read(self) -> DataFrame:
        """Return the embeddings from all committed batches."""
        return (
            self._vectors.read()
            if self._vectors.exists()
            else create_small_dataframe(self._spark, [], _STORE_SCHEMA)
        )

    def _append(
        self,
        labelled_entries: DataFrame,
        model: FrozenModel,
        images: DataFrame,
        batch_id: int,
    ) -> None:
        with scratch_scope(self._spark):
            self._vectors.upsert(
                embed_files(labelled_entries, images, model), f"batch-{batch_id}"
            )

    def _append_by_name(
        self, entries: DataFrame, image_folder: str, model: FrozenModel
    ) -> None:
        if self._vectors.exists():
            entries = entries.join(
                self._vectors.read_with_superseded(), "sample_id", "left_anti"
            )
        if entries.isEmpty():
            return
        with scratch_scope(self._spark):
            embeddings = load_listed_images(
                entries, image_folder, vectors_by(model)
            ).filter("status = 'ok'")
            if not embeddings.isEmpty():
                self._vectors.upsert(embeddings.select(*SAMPLE_COLUMNS, "embedding"))


def _materialize_labelled_entries(manifest: DataFrame) -> DataFrame:
    return materialize_static_side(
        manifest.filter("label IS NOT NULL AND image IS NOT NULL"), "image"
    )
