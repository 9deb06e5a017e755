"""Replay a stored table as a file stream to backfill or test a streaming job.

The table is split into chunks. The job runs once per chunk with an ``availableNow`` trigger, like
a scheduled job, so every run after the first resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.functions.hashing import row_hash
from aerostrata.session import limit_shuffle_partitions, default_conf
from aerostrata.sources.csv_files import stream_csv_files, write_csv_folder
from aerostrata.sources.datasets import write_dataset
from aerostrata.sources.folders import Folder
from aerostrata.sources.scratch import scratch_dir

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def replay(
    df: DataFrame, job: StreamingJob, num_chunks: int = 3, as_csv: bool = False
) -> str:
    """Stream ``df`` through ``job(stream_df, output_dir)`` and return the new output directory.

    With ``as_csv``, the rows are written as CSV files and the stream contains the file paths.
    """
    spark = df.sparkSession
    input_dir = scratch_dir(spark, "feed")
    output_dir = scratch_dir(spark, "stream")
    input_folder = Folder(spark, input_dir)
    input_folder.create_temporary()
    Folder(spark, f"{input_dir}/arrived").create()

    chunked_df = df.withColumn("wave", F.pmod(row_hash(df.columns), num_chunks))
    if as_csv:
        write_csv_folder(chunked_df, f"{input_dir}/waiting", ["wave"])
        stream_df = stream_csv_files(spark, f"{input_dir}/arrived/*")
    else:
        write_dataset(chunked_df, f"{input_dir}/waiting", ["wave"])
        stream_df = spark.readStream.schema(df.schema).parquet(f"{input_dir}/arrived/*")

    writer = job(stream_df, output_dir).trigger(availableNow=True)
    # Streaming cannot coalesce small shuffle partitions, and each commits state files every batch.
    with default_conf(spark), limit_shuffle_partitions(df, least=2):
        for chunk_id in range(num_chunks):
            if input_folder.contains(f"waiting/wave={chunk_id}"):
                input_folder.rename(f"waiting/wave={chunk_id}", f"arrived/{chunk_id}")
            writer.start().awaitTermination()
    return output_dir
